"""Graded document quality: ordinal regression on hashed words.

One weight per hashed word gives each text a score; ordered thresholds on it
give the chance of every grade or better (a cumulative-link model). The expected
grade ranks documents, and the chance of the best grade selects them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.textbytes import LOWER, SPACE, hash_spans, row_blocks, runs
from postlens.sources.tables import read_table

# Words and marks fall into this many buckets.
BUCKETS = 1 << 18
# At most about this many rated documents are used for the fit, chosen by id hash.
TRAINING_DOCUMENTS = 10_000
GRADES = ("toxic", "poor", "good")
# Kinds of bytes: white space, punctuation, and all that makes words.
KINDS = np.full(256, 2, np.int8)
KINDS[[code for code in range(128) if not chr(code).isalnum()]] = 1
KINDS[SPACE] = 0


def text_features(column: pa.Array) -> Iterator[np.ndarray]:
    """The distinct buckets of each text's lower-cased words and runs of punctuation."""
    for _, _, data, offsets in row_blocks(column):
        data = LOWER[data]
        starts, ends, first = runs(KINDS[data], offsets)
        buckets = (hash_spans(data, starts, ends) >> np.uint64(46)).astype(np.int32)
        yield from (np.unique(buckets[a:b]) for a, b in zip(first[:-1], first[1:]))


def chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_grades(features: list[np.ndarray], grades: np.ndarray, steps: int = 150, rate: float = 0.05,
               penalty: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Word weights and ascending thresholds by full gradient steps (Adam); rare grades weigh as much as common ones."""
    count = len(GRADES)
    rows = np.repeat(np.arange(len(features)), [len(x) for x in features])
    # A text without words has an empty list, which pandas gives as floats.
    words, columns = np.unique(np.concatenate(features).astype(np.int64), return_inverse=True)
    share = len(grades) / np.maximum(np.bincount(grades, minlength=count), 1)
    importance = share[grades] / share[grades].sum()
    # The parameters: a weight for each word, the first threshold, and the logs of the gaps to the next ones.
    values = np.zeros(len(words) + count - 1)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        gaps = np.exp(values[len(words) + 1:])
        edges = np.concatenate([[-np.inf], values[len(words)] + np.concatenate([[0], np.cumsum(gaps)]), [np.inf]])
        scores = np.bincount(rows, values[columns], minlength=len(features))
        reach, beyond = chance(scores - edges[grades]), chance(scores - edges[grades + 1])
        reach[grades == 0], beyond[grades == count - 1] = 1, 0
        within = np.maximum(reach - beyond, 1e-9)
        slope = np.zeros_like(values)
        slope[:len(words)] = np.bincount(columns, (importance * (1 - reach - beyond))[rows], minlength=len(words))
        at_edge = (np.bincount(grades, -importance * reach * (1 - reach) / within, minlength=count + 1)
                   + np.bincount(grades + 1, importance * beyond * (1 - beyond) / within, minlength=count + 1))[1:count]
        slope[len(words):] = np.cumsum(at_edge[::-1])[::-1]
        slope[len(words) + 1:] *= gaps
        slope[:len(words)] -= penalty * values[:len(words)]
        mean += 0.1 * (slope - mean)
        square += 0.001 * (slope ** 2 - square)
        values += rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    weights = np.zeros(BUCKETS)
    weights[words] = values[:len(words)]
    return weights, values[len(words)] + np.concatenate([[0], np.cumsum(np.exp(values[len(words) + 1:]))])


def train_grades(rated: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The model from ``doc_id, text, grade``, with grades counted from 0; without any rows it finds all texts alike."""
    total = rated.where("grade is not null").count()
    if not total:
        return np.zeros(BUCKETS), np.arange(1.0, len(GRADES)) - len(GRADES)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(text_features(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int32()))],
                                             names=["grade", "features"])

    place = F.pmod(F.xxhash64("doc_id", F.lit("quality")), F.lit(1_000_000))
    sample = (rated.where("grade is not null").where(place <= 1_000_000 * TRAINING_DOCUMENTS // total)
              .orderBy("doc_id").select("grade", "text")
              .mapInArrow(collect, "grade int, features array<int>").toPandas())
    return fit_grades(list(sample["features"]), sample["grade"].to_numpy())


def grade_documents(docs: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``doc_id, expected_grade, good_chance`` of every row, judged by the whole ``text`` alone.

    The expected grade runs from 0 to the best grade, and ``good_chance`` is the
    chance of the best grade. Equal texts are graded alike; null and empty texts
    get what a text without any known word gets.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, thresholds = shared.value
        for batch in batches:
            scores = np.array([weights[found].sum() for found in text_features(batch.column(1))])
            reach = chance(scores.reshape(-1, 1) - thresholds)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(reach.sum(axis=1)), pa.array(reach[:, -1])],
                                             names=["doc_id", "expected_grade", "good_chance"])

    return docs.select("doc_id", "text").mapInArrow(grade, "doc_id long, expected_grade double, good_chance double")


def acceptability() -> Column:
    """The grade of a rated document: toxic, else poor, else good."""
    return F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's expected grade and whether to keep it, learned from the rated ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    ratings = read_table(spark, data_dir, "labels").select("doc_id", acceptability().alias("grade"))
    return (grade_documents(docs, train_grades(docs.join(ratings, "doc_id")))
            .withColumn("kept", F.col("good_chance") >= 0.5))
