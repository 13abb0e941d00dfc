"""Mix sources to target weights by hash thresholds.

Every document has a fixed place on a line of hash values. Per source, sizes are
summed by hash bucket; the budget ends in one bucket, and only that bucket is
summed again by finer buckets, down to single documents. The mix then takes the
documents below their source's threshold: a filter, with no sorting, and a
larger budget only ever moves the threshold up. Whole documents seldom end just
at the budget, so a few from above the threshold close the gap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from postlens.llm.storage import Workspace
from postlens.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
MAX_REPEATS = 3
# Buckets of one level are 2**LEVEL_BITS parts of the level above; four levels
# tell apart documents of sources with up to 2**48 of them.
LEVEL_BITS = 12
LEVELS = 4
# Documents per source that may close the gap.
FILLS = 4
# Thresholds are broadcast up to this many sources, and joined by key beyond.
BROADCAST_SOURCES = 100_000


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def hash_place(key: str) -> Column:
    """A document's place: 48 bits, the same on every run."""
    return F.shiftrightunsigned(F.xxhash64(F.col(key), F.lit("mix")), 64 - LEVEL_BITS * LEVELS)


def mix_targets(sources: DataFrame) -> DataFrame:
    """Add ``target`` to ``sources`` (``source, source_size, weight``; one row each).

    The weights share the total size. A target stops at MAX_REPEATS times its
    source's size, and the others share what is left over by weight. With the
    sources in the order in which they reach that limit as the common rate per
    unit of weight rises, one running sum finds the final rate.
    """
    limit = MAX_REPEATS * F.col("source_size")
    order = W.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(W.unboundedPreceding, -1)
    rate = ((F.sum("source_size").over(W.partitionBy()) - F.coalesce(F.sum(limit).over(before), F.lit(0)))
            / F.sum("weight").over(order.rowsBetween(0, W.unboundedFollowing)))
    open_rate = F.when(rate * F.col("weight") <= limit, rate)
    return (sources.withColumn("rate", open_rate)
            .withColumn("rate", F.first("rate", ignorenulls=True).over(
                order.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)))
            .withColumn("target", F.least(limit.cast("double"), F.coalesce(F.col("rate") * F.col("weight"), limit)))
            .drop("rate"))


def cyclic_weights(sizes: DataFrame) -> DataFrame:
    """One row per source with its size and weight: 1, 2, 3, repeating, by source name, null last."""
    number = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last()))
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("weight", (number - 1) % 3 + 1))


def mix_thresholds(sizes: DataFrame, targets: DataFrame, work: Workspace) -> DataFrame:
    """Per source: ``repeats``, how often every document is taken, and ``cut`` and ``extra``, the places taken once more.

    Those are all places below ``cut`` and the few in ``extra``.

    ``sizes`` has ``source, place, size``; ``targets`` has ``source, source_size, target``.
    """
    repeats = F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0))).cast("int")
    cuts = work.save(targets.withColumn("repeats", repeats)
                     .withColumn("left", F.col("target") - F.col("repeats") * F.col("source_size"))
                     .withColumn("cut", F.lit(0).cast("long")))
    for level in range(1, LEVELS + 1):
        shift = LEVEL_BITS * (LEVELS - level)
        inside = F.shiftright("place", shift + LEVEL_BITS) == F.shiftright("cut", shift + LEVEL_BITS)
        buckets = (sizes.join(at_source(cuts.select("source", "cut", "left")), F.col("source").eqNullSafe(F.col("of_source")))
                   .where(inside)
                   .groupBy("source", "left", F.shiftright("place", shift).alias("bucket"))
                   .agg(F.sum("size").alias("size")))
        found = (buckets.withColumn("upto", F.sum("size").over(W.partitionBy("source").orderBy("bucket")))
                 .where("upto > left")
                 .groupBy("source").agg(F.min(F.struct("bucket", "size", "upto")).alias("edge")))
        edge = F.col("edge")
        cuts = work.save(
            cuts.join(found.select(F.col("source").alias("of_source"), "edge"),
                      F.col("source").eqNullSafe(F.col("of_source")), "left")
            .withColumn("cut", F.when(edge.isNotNull(), F.shiftleft(edge["bucket"], shift))
                        .otherwise(F.col("cut")))
            .withColumn("left", F.when(edge.isNotNull(), F.col("left") - edge["upto"] + edge["size"])
                        .otherwise(F.col("left")))
            .drop("of_source", "edge"))
    return close_gaps(sizes, cuts, work).drop("left")


def close_gaps(sizes: DataFrame, cuts: DataFrame, work: Workspace) -> DataFrame:
    """Add ``extra`` to ``cuts``: places from ``cut`` on whose sizes make up for what is ``left``.

    Each turn takes the largest document that still fits. The last one takes what
    comes nearest, even beyond the target.
    """
    own_source = F.col("source").eqNullSafe(F.col("of_source"))
    loose = work.save(sizes.join(at_source(cuts.select("source", "cut", "left")), own_source).where("place >= cut and size > 0")
                      .groupBy("source", "place", "left").agg(F.sum("size").alias("size")).where("size < 2 * left").drop("left"))
    cuts = cuts.withColumn("extra", F.array().cast("array<bigint>"))
    for turn in range(1, FILLS + 1):
        gap = F.col("left") - F.col("size")
        best = (loose.join(at_source(cuts.select("source", "left", "extra")), own_source)
                .where(~F.array_contains("extra", F.col("place")))
                .where(F.abs(gap) < F.col("left") if turn == FILLS else gap >= 0)
                .groupBy("source").agg(F.min(F.struct(F.abs(gap).alias("gap"), "place", "size")).alias("best")))
        cuts = work.save(cuts.join(best.withColumnRenamed("source", "of_source"), own_source, "left")
                         .withColumns({"extra": F.concat("extra", F.array_compact(F.array("best.place"))),
                                       "left": F.col("left") - F.coalesce("best.size", F.lit(0))}).drop("of_source", "best"))
    return cuts


def at_source(thresholds: DataFrame) -> DataFrame:
    """The thresholds, ready to join to documents: broadcast if the sources are few."""
    thresholds = thresholds.withColumnRenamed("source", "of_source")
    few = thresholds.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES
    return F.broadcast(thresholds) if few else thresholds


def plan_mix(docs: DataFrame, work: Workspace) -> tuple[DataFrame, DataFrame]:
    """The documents' ``doc_id, source, size, place`` and the thresholds of their sources."""
    sizes = work.save(docs.select("doc_id", "source", word_count("text").alias("size"), hash_place("doc_id").alias("place")))
    return sizes, mix_thresholds(sizes, mix_targets(cyclic_weights(sizes)), work)


def times_taken() -> Column:
    return F.col("repeats") + ((F.col("place") < F.col("cut")) | F.array_contains("extra", F.col("place"))).cast("int")


def mix_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as its source's target asks.

    Sizes are words of ``text`` (null: none); null is a source of its own.
    Documents without words never change a total and follow their place like
    any other. Equal ``doc_id`` values are taken together. Columns stay as they are.
    """
    _, cuts = plan_mix(docs, Workspace(spark, "mix"))
    plan = at_source(cuts.select("source", "repeats", "cut", "extra"))
    rows = docs.select(F.struct("*").alias("doc"), F.col("source").alias("in_source"), hash_place("doc_id").alias("place"))
    return (rows.join(plan, F.col("in_source").eqNullSafe(F.col("of_source")))
            .withColumn("times", times_taken()).where("times > 0")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("times"))))
            .select("doc.*"))


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words that the mix takes."""
    sizes, cuts = plan_mix(read_table(spark, data_dir, "documents"), Workspace(spark, "mix"))
    return (sizes.join(at_source(cuts), F.col("source").eqNullSafe(F.col("of_source")))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * times_taken()).alias("taken")))
