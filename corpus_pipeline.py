"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that the
next one works on; the last returns their token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm import bpe, language, mixing, near_duplicates, repeated_passages
from postlens.llm.storage import Workspace
from postlens.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text is in some language; those without any letter go."""
    return language.keep_identified(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.keep_one_of_each(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without the passages that an earlier document has."""
    return repeated_passages.remove_repeated_passages(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each source's documents as often as its weight asks."""
    return mixing.mix_documents(spark, docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id, lang, source, n_tokens, ids``: every text as token ids."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE)
    return bpe.encode_documents(docs, ranks).select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("language identification", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each one's result stored before the next."""
    work = Workspace(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = work.save(stage(spark, docs, data_dir))
    return docs
