"""Session helpers: a tuned SparkSession and a shared work folder."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC day and hour buckets, adaptive query execution
# (partition coalescing and skew-join splitting), Arrow for pandas UDFs.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


# For the long-running streams: window state in RocksDB (off-heap, spills to
# local disk, checkpoints incrementally) instead of executor heap maps.
STREAMING_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def sizing_conf(input_bytes: int, cores: int, partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Partition settings for a run over ``input_bytes`` on ``cores`` task slots.

    Scan splits of ``partition_bytes``; as many initial shuffle partitions as
    scan splits (at least two per core), which adaptive execution then merges
    toward 128 MB and splits where a key is skewed. Every task's input stays
    far below executor memory, so aggregations spill rather than fail.
    """
    splits = max(2 * cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(splits),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(splits),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 << 20),
    }


def build_session(master: str | None = None, app_name: str = "postlens",
                  conf: dict[str, str] | None = None, streaming: bool = False) -> SparkSession:
    """Create or get a session with the package defaults applied.

    ``streaming`` adds the RocksDB state store settings; they must be in place
    before a stream first starts from an empty checkpoint.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {**DEFAULT_CONF, **(STREAMING_CONF if streaming else {}), **(conf or {})}
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone so that days and hours are UTC buckets."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints, models and job tables.

    It is the folder named by ``spark.checkpoint.dir``. Only when that setting
    is absent on a local master (a laptop or a test) a fresh folder is created, the
    same for the whole session; on a cluster no local folder would do, so the setting is required there.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="postlens-"))
        base = spark.sparkContext.getCheckpointDir()
    return base.rstrip("/")


def table_dir(spark: SparkSession, data_dir: str, job: str) -> str:
    """The folder of the tables that ``job`` keeps for ``data_dir``; every run overwrites them."""
    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/postlens-tables/{job}-{key}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the shared folder for one run of ``job``.

    Stream checkpoints and sink tables of a run live here, so a fresh run never
    resumes another run's progress by accident.
    """
    path = f"{shared_dir(spark)}/postlens-runs/{job}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path
