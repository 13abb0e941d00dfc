"""Hard negatives: vectors of another label that score nearly as high as an anchor's positives.

Rows lie in blocks, dimension by dimension. For each anchor a block is scanned
vertically: the dimensions in which the anchor is largest come first, and after
every few of them the least and the most that the remaining ones can add (from
the block's extremes in each) rule out rows that can no longer be among the
results. Only rows that stay to the end have full scores, which are exact.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from postlens.llm.storage import Workspace

POSITIVES = 5
NEGATIVES = 5
# A negative scores at least this many hundredths of the positive, and no more than the positive.
LEAST_PERCENT = 80
# Components count in steps of 1 / SCALE.
SCALE = 256
# Rows and anchors meet in groups of at most about this many of each.
BLOCK_ROWS = 10_000
BLOCK_ANCHORS = 20_000
DIMENSIONS_AT_ONCE = 8

Judge = Callable[[np.ndarray, np.ndarray], np.ndarray]


class Block:
    """Rows of equal width, stored by dimension."""

    def __init__(self, rows: pd.DataFrame):
        if rows["vec_id"].duplicated().any():
            order = sorted(range(len(rows)), key=lambda i: (rows["vec_id"].iat[i], rows["label"].iat[i], tuple(rows["vector"].iat[i])))
            rows = rows.iloc[order].drop_duplicates("vec_id")
        self.ids, self.labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        # Whole numbers up to 2**53 are exact as doubles, which multiply faster.
        self.columns = np.ascontiguousarray(np.stack(rows["vector"].to_numpy()).T.astype(np.float64))
        self.extremes = np.stack([self.columns.min(axis=1), self.columns.max(axis=1)], axis=1)

    def scan(self, anchor: np.ndarray, rows: np.ndarray, judge: Judge) -> tuple[np.ndarray, np.ndarray]:
        """Those of ``rows`` that ``judge`` keeps, best first (ties by id), and their scores.

        ``judge`` sees the least and the most that each row can still score.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        reach = np.sort(anchor[order, None] * self.extremes[order], axis=1)
        left = np.vstack([np.cumsum(reach[::-1], axis=0)[::-1], [[0, 0]]])
        scores = np.zeros(len(rows))
        for at in range(0, len(order), DIMENSIONS_AT_ONCE):
            some = order[at:at + DIMENSIONS_AT_ONCE]
            scores += anchor[some] @ self.columns[np.ix_(some, rows)]
            least, most = left[at + len(some)]
            kept = judge(scores + least, scores + most)
            rows, scores = rows[kept], scores[kept]
        order = np.lexsort([self.ids[rows], -scores])
        return rows[order], scores[order].astype(np.int64)


def among_best(count: int) -> Judge:
    """Keeps what may be one of the ``count`` best."""
    def judge(least: np.ndarray, most: np.ndarray) -> np.ndarray:
        return most >= np.partition(least, -count)[-count] if len(least) > count else np.ones(len(least), bool)

    return judge


def among_best_within(windows: list[tuple[int, int]], count: int) -> Judge:
    """Keeps what may be one of the ``count`` best scores within any of ``windows`` (lowest and highest score)."""
    def judge(least: np.ndarray, most: np.ndarray) -> np.ndarray:
        kept = np.zeros(len(least), bool)
        for low, high in windows:
            possible, certain = (most >= low) & (least <= high), least[(least >= low) & (most <= high)]
            if len(certain) > count:
                possible &= most >= np.partition(certain, -count)[-count]
            kept |= possible
        return kept

    return judge


def positives_in_block(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
    """The best rows of each anchor's own label."""
    found = {"anchor_id": [], "positive_id": [], "positive_score": []}
    if len(rows):
        block = Block(rows)
        for anchor, label, vector in zip(anchors["anchor_id"], anchors["anchor_label"], anchors["anchor"]):
            same = np.flatnonzero((block.labels == label) & (block.ids != anchor))
            best, scores = block.scan(vector.astype(np.float64), same, among_best(POSITIVES))
            found["anchor_id"] += [anchor] * len(best[:POSITIVES])
            found["positive_id"] += block.ids[best[:POSITIVES]].tolist()
            found["positive_score"] += scores[:POSITIVES].tolist()
    return pd.DataFrame(found)


def negatives_in_block(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
    """For each positive of each anchor, the best rows of other labels that score nearly as high."""
    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    found = []
    block = Block(rows) if len(rows) else None
    for anchor, label, vector, ids, tops in zip(*(anchors[c] for c in ("anchor_id", "anchor_label", "anchor", "positive_ids",
                                                                       "positive_scores"))) if block else ():
        windows = [(-(-LEAST_PERCENT * int(top) // 100), int(top)) for top in tops]
        best, scores = block.scan(vector.astype(np.float64), np.flatnonzero(block.labels != label),
                                  among_best_within(sorted(set(windows)), NEGATIVES))
        for positive, (low, high) in zip(ids, windows):
            fits = np.flatnonzero((scores >= low) & (scores <= high))[:NEGATIVES]
            found += [(anchor, positive, high, block.ids[best[i]], scores[i]) for i in fits]
    return pd.DataFrame(found, columns=names)


def steps_of(vector: str) -> Column:
    """The vector in whole steps, rounded down; null if a component is null or not finite."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE)))


def parts(count: int, size: int) -> int:
    return max(1, -(-count // size))


def all_of(count: int) -> Column:
    """One row for each part."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))


def best_of(found: DataFrame, keys: list[str], score: str, row: str, count: int) -> DataFrame:
    """Add ``rank`` and keep the ``count`` best of each group; every task drops the rest before the shuffle."""
    order = W.partitionBy(*keys).orderBy(F.col(score).desc(), row)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(vectors: DataFrame, anchors: Column) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id, label, embedding``; ``anchors`` says which rows are
    anchors. A score is the inner product in whole steps. An anchor's positives
    are the POSITIVES best other rows of its label, and each gets its NEGATIVES
    best rows of other labels that score at least LEAST_PERCENT hundredths of
    it and no more than it; ties go to the smaller id. Fewer are returned where
    there are fewer. A positive without such rows has no row, nor has one that
    scores below zero.

    Rows with a null label, or a vector that is null or holds a null or
    non-finite component, take no part. Only vectors of equal width are
    compared. Of several rows with one id, the least by label and vector counts.
    Products must stay below 2**53. Other columns are left out.
    """
    work = Workspace(vectors.sparkSession, "hard-negatives")
    rows = (vectors.select("vec_id", "label", steps_of("embedding").alias("vector"), anchors.alias("asking"))
            .where("label is not null and size(vector) > 0").withColumn("width", F.size("vector")))
    total, asking = rows.agg(F.count("*"), F.count_if("asking")).first()
    blocks, crowds = parts(total, BLOCK_ROWS), parts(asking, BLOCK_ANCHORS)
    first = F.min(F.struct("label", "vector", "width")).alias("first")
    asked = (rows.where("asking").groupBy(F.col("vec_id").alias("anchor_id")).agg(first)
             .select("anchor_id", F.col("first.label").alias("anchor_label"), F.col("first.vector").alias("anchor"), "first.width",
                     F.pmod(F.xxhash64("anchor_id"), F.lit(crowds)).alias("crowd")))
    keys = ["width", "block", "crowd"]
    by_block = (rows.select("vec_id", "label", "vector", "width", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"),
                            all_of(crowds).alias("crowd")).groupBy(*keys))

    def at_every_block(asked: DataFrame):
        return asked.withColumn("block", all_of(blocks)).groupBy(*keys)

    positives = work.save(best_of(
        at_every_block(asked).cogroup(by_block)
        .applyInPandas(positives_in_block, "anchor_id long, positive_id long, positive_score long"),
        ["anchor_id"], "positive_score", "positive_id", POSITIVES))
    listed = F.array_sort(F.collect_list(F.struct("rank", "positive_id", "positive_score"))).alias("listed")
    with_positives = (asked.join(positives.groupBy("anchor_id").agg(listed), "anchor_id")
                      .withColumns({"positive_ids": F.col("listed.positive_id"), "positive_scores": F.col("listed.positive_score")})
                      .drop("listed"))
    negatives = at_every_block(with_positives).cogroup(by_block).applyInPandas(
        negatives_in_block, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return (best_of(negatives, ["anchor_id", "positive_id"], "negative_score", "negative_id", NEGATIVES)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
