"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.sources.tables import read_table

UNKNOWN = "und"
# Character pairs and triples fall into this many buckets.
BUCKETS = 1 << 14
LETTER = r"\p{L}"
# At most about this many labelled documents are counted for the model, chosen by id hash within each language.
TRAINING_DOCUMENTS = 20_000


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct buckets of a text's n-grams and how often each occurs."""
    codes = np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA6B)
    triples = (pairs[:-1] ^ (pairs[:-1] >> np.uint32(15))) * np.uint32(0xC2B2AE35) + codes[2:] * np.uint32(0x27D4EB2F)
    grams = np.concatenate([pairs, triples])
    buckets = (grams ^ (grams >> np.uint32(13))) * np.uint32(0x165667B1) >> np.uint32(18)
    return np.unique(buckets.astype(np.uint16), return_counts=True)


def count_ngrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From ``lang, text`` to each task's ``lang, bucket, n``."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            buckets, counts = ngram_counts(text)
            totals.setdefault(lang, np.zeros(BUCKETS, np.int64))[buckets] += counts
    for lang, counts in totals.items():
        filled = np.flatnonzero(counts)
        yield pd.DataFrame({"lang": lang, "bucket": filled.astype("int32"), "n": counts[filled]})


def even_limit(sizes: list[int], bound: int) -> float:
    """The most that each group may keep so that all keep ``bound`` together; small groups keep all they have."""
    left = bound
    for place, size in enumerate(sorted(sizes)):
        limit = left / (len(sizes) - place)
        if size > limit:
            return limit
        left -= size
    return float("inf")


def train_language_model(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and their log-probabilities per bucket, from ``doc_id, lang, text``.

    Rows without language or text are left out. Every language weighs the same
    beforehand. Without any labelled row the model knows no language.
    """
    labelled = labelled.where("lang is not null and text is not null")
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    limit = even_limit(list(sizes.values()), TRAINING_DOCUMENTS)
    crowded = [F.lit(x) for lang, size in sizes.items() if size > limit for x in (lang, limit / size)]
    if crowded:
        place = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1_000_000)) / 1_000_000
        labelled = labelled.where(place < F.coalesce(F.create_map(*crowded)[F.col("lang")], F.lit(1.0)))
    counted = (labelled.select("lang", "text").mapInPandas(count_ngrams, "lang string, bucket int, n long")
               .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counted["lang"].unique())
    counts = np.ones((len(languages), BUCKETS))
    counts[np.searchsorted(languages, counted["lang"]), counted["bucket"]] += counted["n"]
    return languages, np.log(counts / counts.sum(axis=1, keepdims=True))


def identify_languages(docs: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """Add ``lang_pred`` and ``score``, its probability, judged by the whole ``text`` alone.

    Text that is null, empty or has no letter is ``und`` with score 0, as is any
    text when the model knows no language. Equal texts get equal results; a tie
    goes to the language that sorts first. Columns of those names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        languages, weights = shared.value
        by_bucket = np.ascontiguousarray(weights.T)
        for texts in batches:
            best, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            for row in np.flatnonzero(texts.notna()) if languages else []:
                buckets, counts = ngram_counts(texts.iloc[row])
                logs = by_bucket[buckets].T @ counts
                chances = np.exp(logs - logs.max())
                best[row], score[row] = languages[chances.argmax()], chances.max() / chances.sum()
            yield pd.DataFrame({"lang_pred": best, "score": score})

    known = F.when(F.col("text").rlike(LETTER), F.col("text"))
    return (docs.withColumn("_found", predict(known))
            .withColumns({"lang_pred": F.col("_found.lang_pred"), "score": F.col("_found.score")}).drop("_found"))


def held_out() -> Column:
    """One document in five, by id, is kept from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from those not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = train_language_model(docs.where(~held_out()))
    return (identify_languages(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out().alias("held_out"), "lang_pred", "score"))


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents whose text is in some language, each with its ``lang``; the rest go.

    All documents labelled with a language train the model, and those without
    such a label get the predicted one. Other columns stay as they are. Where no
    document is labelled, any text with a letter stays, and ``lang`` with it.
    """
    model = train_language_model(docs.where(F.col("lang") != UNKNOWN))
    if not model[0]:
        return docs.where(F.col("text").rlike(LETTER))
    # Passed through a generator, a prediction is made once for its two uses.
    found = identify_languages(docs.select("text", F.struct("*").alias("doc")), model)
    return (found.select("doc", F.explode(F.array("lang_pred")).alias("lang_pred")).where(F.col("lang_pred") != UNKNOWN)
            .select(F.col("doc").withField("lang", F.coalesce(F.nullif("doc.lang", F.lit(UNKNOWN)), "lang_pred")).alias("doc"))
            .select("doc.*"))
