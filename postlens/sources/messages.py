"""The post message topic: subscribe, read landed dumps, publish.

A topic entry has ``partition, offset, timestamp, topic, value`` with the
message as UTF-8 JSON bytes in ``value``. The Kafka source yields exactly these
columns; landed dumps of the topic (parquet) carry the same schema, so every
operator downstream works on either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.schemas import TOPIC_ENTRY
from postlens.sources.tables import any_path, path_exists


def read_message_stream(spark: SparkSession, path: str | None = None,
                        kafka: dict[str, str] | None = None,
                        starting: str = "latest",
                        max_files_per_trigger: int | None = None,
                        positions: str | None = None) -> DataFrame:
    """Subscribe to the message topic as a stream.

    A query without a checkpoint starts at ``starting``: at 'latest' it reads
    only entries appended from now on, at 'earliest' all of them. A restarted
    query always continues from its checkpoint. With ``kafka``
    (``kafka.bootstrap.servers`` and ``subscribe`` at least) a broker is read;
    with ``path``, a folder of landed topic dumps is followed. Dumps have no
    reader positions of their own, so 'latest' also needs ``positions``, a place
    beside the query's checkpoint that remembers where it started.
    """
    if kafka:
        reader = spark.readStream.format("kafka").option("startingOffsets", starting)
        for key, value in kafka.items():
            reader = reader.option(key, value)
        return reader.load().select(*TOPIC_ENTRY.fieldNames())
    if path is None:
        raise ValueError("give a Kafka configuration or a path of landed topic dumps")
    reader = spark.readStream.schema(TOPIC_ENTRY).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    entries = reader.load(path)
    if starting == "earliest":
        return entries
    if positions is None:
        raise ValueError("starting='latest' on landed dumps needs positions, where the start is remembered")
    return entries.where(_appended_since(starting_positions(spark, path, positions)))


def starting_positions(spark: SparkSession, path: str, positions: str) -> dict[int, int]:
    """Per topic partition, the first offset after the entries landed at ``path`` when this was first called.

    The answer is stored at ``positions``; later calls read it back. There is
    one row per partition of the topic, as many as a broker would list.
    """
    if not path_exists(spark, f"{positions}/_SUCCESS"):
        landed = spark.read.schema(TOPIC_ENTRY).parquet(path) if any_path(spark, path) else \
            spark.createDataFrame([], TOPIC_ENTRY)
        (landed.groupBy("partition").agg((F.max("offset") + 1).alias("next"))
         .coalesce(1).write.mode("overwrite").parquet(positions))
    return {row["partition"]: row["next"] for row in spark.read.schema("partition int, next long").parquet(positions).collect()}


def _appended_since(following: dict[int, int]) -> Column:
    """Entries from their partition's next offset on; all entries of a partition that did not exist yet."""
    appended = ~F.col("partition").isin(list(following))
    for partition, offset in following.items():
        appended = appended | ((F.col("partition") == partition) & (F.col("offset") >= offset))
    return appended


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read landed topic dumps as a batch table."""
    return spark.read.schema(TOPIC_ENTRY).parquet(path)


def entry_text(entries: DataFrame) -> DataFrame:
    """``partition, offset, value`` with the payload decoded from UTF-8 to text."""
    return entries.select("partition", "offset", F.col("value").cast("string").alias("value"))


def write_messages(messages: DataFrame, kafka: dict[str, str] | None = None,
                   path: str | None = None, mode: str = "append") -> None:
    """Publish serialised messages (a ``value`` column), without a message key.

    A column ``topic`` sends each row to its own topic, all in one write. With
    ``kafka`` (``kafka.bootstrap.servers``, and ``topic`` unless the rows name
    theirs) rows go to the broker; otherwise they are written as text lines
    under ``path``, one folder per named topic.
    """
    columns = ["topic"] if "topic" in messages.columns else []
    if kafka:
        writer = messages.select(*columns, F.col("value").cast("binary").alias("value")).write.format("kafka")
        for key, value in kafka.items():
            writer = writer.option(key, value)
        writer.save()
        return
    if path is None:
        raise ValueError("give a Kafka configuration or an output path")
    messages.select(*columns, "value").write.mode(mode).partitionBy(*columns).text(path)


def read_topics(spark: SparkSession, path: str) -> DataFrame:
    """``topic, value`` of the messages that ``write_messages`` sent to topics under ``path``."""
    return spark.read.schema("value string, topic string").text(path).select("topic", "value")
