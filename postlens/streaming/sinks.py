"""Micro-batch sinks that tolerate replays, and readers of what they wrote.

``foreachBatch`` may hand the same batch id to a sink again after a failure.
Every sink here overwrites a batch's own ``batch_id=<n>`` folder, so a replay
replaces exactly its own earlier output, also when it has no rows any more: the table never holds a batch twice, and nothing else is touched.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.sources.tables import finished_folders, path_exists

BATCH_ID = "batch_id"
# A compacted folder's name holds the last batch in it.
UPTO = "upto"
# A table of current rows: its parts, each part's two slots, and the batch that wrote a slot.
PART, SLOT, VERSION = "part", "slot", "version"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch to ``path``, replacing that batch id's earlier output."""
    df.write.mode("overwrite").parquet(f"{path}/{BATCH_ID}={int(batch_id)}")


def read_batches(spark: SparkSession, path: str, schema: T.StructType,
                 with_batch_id: bool = False) -> DataFrame:
    """All rows written by ``write_batch`` at ``path`` (empty when none were)."""
    full = T.StructType([*schema.fields, T.StructField(BATCH_ID, T.LongType())])
    df = spark.read.schema(full).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], full)
    return df if with_batch_id else df.drop(BATCH_ID)


def latest_per_key(changelog: DataFrame, keys: list[str]) -> DataFrame:
    """The row of each key from its latest batch: the current value of an update stream.

    One group-by on the key with ``max_by``; partial aggregation keeps the
    shuffle to one row per key and partition.
    """
    values = [c for c in changelog.columns if c not in keys and c != BATCH_ID]
    latest = (changelog.groupBy(*keys)
              .agg(F.max_by(F.struct(*values), F.col(BATCH_ID)).alias("v")))
    ordered = [c for c in changelog.columns if c != BATCH_ID]
    return latest.select(*[F.col(c) if c in keys else F.col(f"v.{c}").alias(c) for c in ordered])


def snapshot_latest(spark: SparkSession, changelog_path: str, snapshot_path: str,
                    keys: list[str], schema: T.StructType) -> int | None:
    """Write the current value of every key to a new snapshot table.

    The snapshot records the last batch id it covers; ``latest_from_snapshot``
    then reads the snapshot plus only the newer changelog partitions (pruned
    on ``batch_id``), so the cost of the current view stops growing with the
    stream's age. The changelog itself is left untouched. Returns the batch id
    covered, or None when the changelog is empty.
    """
    changelog = read_batches(spark, changelog_path, schema, with_batch_id=True)
    upto = changelog.agg(F.max(BATCH_ID)).first()[0]
    if upto is None:
        return None
    current = latest_per_key(changelog.where(F.col(BATCH_ID) <= upto), keys)
    current.withColumn(BATCH_ID, F.lit(upto).cast("long")).write.mode("overwrite").parquet(snapshot_path)
    return upto


def latest_from_snapshot(spark: SparkSession, changelog_path: str, snapshot_path: str,
                         keys: list[str], schema: T.StructType) -> DataFrame:
    """Current value of every key from a snapshot and the changelog batches after it."""
    full = T.StructType([*schema.fields, T.StructField(BATCH_ID, T.LongType())])
    snapshot, upto = spark.createDataFrame([], full), None
    if path_exists(spark, snapshot_path):
        snapshot = spark.read.schema(full).parquet(snapshot_path)
        upto = snapshot.agg(F.max(BATCH_ID)).first()[0]
    newer = read_batches(spark, changelog_path, schema, with_batch_id=True)
    if upto is not None:
        newer = newer.where(F.col(BATCH_ID) > upto)
    return latest_per_key(snapshot.unionByName(newer), keys)


def compact_batches(spark: SparkSession, batch_path: str, compact_path: str, schema: T.StructType,
                    partition_by: list[str] | None = None) -> int | None:
    """Fold the batches that no earlier compaction has folded into well-sized files.

    A stream writes one folder per micro-batch; after months of one-minute
    batches, opening them all dominates every read. Each compaction writes one
    folder, named for the last batch it holds, and leaves earlier ones alone, so
    its cost follows the new batches only. ``read_compacted`` then reads these
    folders and opens only newer batches. A compaction that stopped midway left
    an unfinished folder, which readers and later compactions pass over. The
    folded batch folders stay in place for the owner's retention policy and may
    be removed. Returns the last batch folded so far, or None when there is none.
    """
    folded = finished_folders(spark, compact_path, UPTO)
    newer = _finished_after(spark, batch_path, folded[-1] if folded else -1)
    if not newer:
        return folded[-1] if folded else None
    writer = (_read_folders(spark, batch_path, BATCH_ID, newer, schema)
              .hint("rebalance", *(partition_by or [])).write.mode("overwrite"))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.option("partitionOverwriteMode", "static").parquet(f"{compact_path}/{UPTO}={newer[-1]}")
    return newer[-1]


def read_compacted(spark: SparkSession, batch_path: str, compact_path: str,
                   schema: T.StructType, with_batch_id: bool = False) -> DataFrame:
    """All rows: the compacted folders plus the finished batches written after them."""
    folded = finished_folders(spark, compact_path, UPTO)
    newer = _finished_after(spark, batch_path, folded[-1] if folded else -1)
    rows = (_read_folders(spark, compact_path, UPTO, folded, schema)
            .unionByName(_read_folders(spark, batch_path, BATCH_ID, newer, schema)))
    return rows if with_batch_id else rows.drop(BATCH_ID)


def _finished_after(spark: SparkSession, batch_path: str, last: int) -> list[int]:
    """Finished batches after ``last``. Batch ids have no gaps, so older folders are never listed."""
    found = []
    while path_exists(spark, f"{batch_path}/{BATCH_ID}={last + 1}/_SUCCESS"):
        last += 1
        found.append(last)
    return found


def _read_folders(spark: SparkSession, path: str, column: str, numbers: list[int], schema: T.StructType) -> DataFrame:
    full = T.StructType([*schema.fields, T.StructField(BATCH_ID, T.LongType())])
    if not numbers:
        return spark.createDataFrame([], full)
    folders = [f"{path}/{column}={number}" for number in numbers]
    return spark.read.schema(full).option("basePath", path).parquet(*folders).select(*full.fieldNames())


# --------------------------------------------------------------------------- current rows

def merge_latest(updates: DataFrame, path: str, keys: list[str], part: Column, batch_id: int) -> None:
    """Bring a table of one current row per key up to date with a micro-batch.

    ``updates`` has the new current row of each key that the batch changed. The
    table is split by ``part`` (text that depends on the keys only, such as a
    window's day), and only the parts that ``updates`` touches are read and
    rewritten. A part has two slots that take turns: the merge reads the newer
    one and replaces the older one. So a merge that stopped midway has damaged
    nothing that its repetition needs, and a batch delivered again leaves the
    table as it was. Null keys are keys like any other.
    """
    spark = updates.sparkSession
    columns = updates.columns
    updates = updates.withColumn(PART, part).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # One row per touched part, as in ``_slots``: names, not data.
        touched = [row[0] for row in updates.select(PART).distinct().collect()]
        stored = _read_slots(spark, path, updates.drop(PART).schema).where(F.col(PART).isin(touched))
        slots = _slots(stored)
        done = [name for name, versions in slots.items() if max(versions.values()) > batch_id]
        base = {name: max((slot for slot in versions if versions[slot] < batch_id), key=versions.get, default=1)
                for name, versions in slots.items() if name not in done}
        both = (stored.where(_in_slots(base)).where(F.col(VERSION) < batch_id).withColumn(BATCH_ID, F.lit(0))
                .select(*columns, PART, BATCH_ID)
                .unionByName(updates.where(~F.col(PART).isin(done)).withColumn(BATCH_ID, F.lit(1))))
        (latest_per_key(both, [*keys, PART])
         .withColumn(SLOT, F.when(F.col(PART).isin([name for name, slot in base.items() if slot == 0]), 1).otherwise(0))
         .withColumn(VERSION, F.lit(batch_id).cast("long"))
         .hint("rebalance", PART)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PART, SLOT).parquet(path))
    finally:
        updates.unpersist()


def read_latest(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The current row of every key, as kept by ``merge_latest`` (empty when it never ran)."""
    stored = _read_slots(spark, path, schema)
    newest = {name: max(versions, key=versions.get) for name, versions in _slots(stored).items()}
    return stored.where(_in_slots(newest)).select(*schema.fieldNames())


def _read_slots(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    full = T.StructType([*schema.fields, T.StructField(VERSION, T.LongType()),
                         T.StructField(PART, T.StringType()), T.StructField(SLOT, T.IntegerType())])
    return spark.read.schema(full).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], full)


def _slots(stored: DataFrame) -> dict[str, dict[int, int]]:
    """Per part: which batch wrote each slot."""
    found: dict[str, dict[int, int]] = {}
    for row in stored.groupBy(PART, SLOT).agg(F.max(VERSION).alias(VERSION)).collect():
        found.setdefault(row[PART], {})[row[SLOT]] = row[VERSION]
    return found


def _in_slots(chosen: dict[str, int]) -> Column:
    """Whether a stored row lies in its part's chosen slot; on folder names alone, so other files stay closed."""
    in_slot = [F.col(PART).isin([name for name in chosen if chosen[name] == slot]) & (F.col(SLOT) == slot)
               for slot in (0, 1)]
    return in_slot[0] | in_slot[1]
