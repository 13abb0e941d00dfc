"""Long-running stream jobs over the message topic and the landed feed.

* ``start_archive``      -- decode, quarantine bad entries, append posts to the archive
* ``start_lang_windows`` -- per-window, per-language counts and mean length
* ``start_user_windows`` -- per-window, per-user mean length
* ``start_feed_ingest``  -- raw statuses to published messages and errors
* ``start_scoring``      -- sentiment scores of new posts as they arrive
* ``start_keyword_sentiment`` -- how posts on each tracked keyword feel, hour by hour
* ``run_streams``        -- the three topic jobs together, each with its own checkpoint
* ``stream_to_table``    -- any stream into an exactly-once batch-id table

Each job writes through ``foreachBatch`` into tables partitioned by batch id
(see ``sinks``), so the checkpoint plus the sink give exactly-once tables: a
restarted query continues from its checkpoint, and a replayed batch replaces
its own output. The window jobs run in update mode and keep a changelog and,
where asked to, a table of the latest row per window, which readers use. Without a
watermark (the default) late entries still update old windows and the state
store keeps every window; a watermark bounds state and drops later entries.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from postlens.functions.time import parse_iso_instant
from postlens.operators import ingest as I
from postlens.operators.sentiment import keyword_sentiment, score_posts
from postlens.operators.windows import window_lang_metrics, window_user_avg_length
from postlens.schemas import FLAT_MESSAGE, POST, SCORED_POST
from postlens.sources.messages import entry_text
from postlens.streaming.sinks import (
    compact_batches,
    latest_per_key,
    merge_latest,
    read_batches,
    read_compacted,
    read_latest,
    write_batch,
)

QUARANTINE = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("reason", T.StringType()),
    T.StructField("payload", T.StringType()),
])

LANG_WINDOW = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("lang", T.StringType()),
    T.StructField("posts_count", T.LongType()),
    T.StructField("avg_length", T.DoubleType()),
])

USER_WINDOW = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("username", T.StringType()),
    T.StructField("avg_length", T.DoubleType()),
])

KEYWORD_HOUR = T.StructType([
    T.StructField("hour", T.TimestampType()),
    T.StructField("keyword", T.StringType()),
    T.StructField("n_posts", T.LongType()),
    T.StructField("n_pos", T.LongType()),
    T.StructField("n_neg", T.LongType()),
    T.StructField("n_neu", T.LongType()),
    T.StructField("avg_prob_pos", T.DoubleType()),
])

STATUS_ERROR = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("reason", T.StringType()),
    T.StructField("payload", T.StringType()),
])

MESSAGE_TEXT = T.StructType([T.StructField("value", T.StringType())])

PAYLOAD = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("value", T.StringType()),
])


@dataclass
class Trigger:
    """When micro-batches run: ``available_now`` drains what is there and stops;
    otherwise batches run every ``interval`` (or back to back when it is None)."""

    available_now: bool = False
    interval: str | None = None

    def apply(self, writer):
        if self.available_now:
            return writer.trigger(availableNow=True)
        if self.interval:
            return writer.trigger(processingTime=self.interval)
        return writer


# --------------------------------------------------------------------------- sinks

def stream_to_table(stream: DataFrame, path: str, checkpoint: str, output_mode: str = "append",
                    trigger: Trigger = Trigger(), name: str | None = None) -> StreamingQuery:
    """Write every micro-batch of ``stream`` into the table at ``path``.

    Each batch goes into its own batch-id partition, replaced if the batch is
    delivered again, so the table is exactly-once together with the checkpoint.
    In update mode the table is a changelog (see ``latest_per_key``).
    """
    writer = (stream.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: write_batch(df, path, bid)))
    if name:
        writer = writer.queryName(name)
    return trigger.apply(writer).start()


# --------------------------------------------------------------------------- archive

def write_archive_batch(entries: DataFrame, batch_id: int, archive_path: str,
                        quarantine_path: str) -> None:
    """Sink of the archive stream for one micro-batch of topic entries.

    The batch is decoded once and persisted; usable posts go to the archive and
    rejected entries, with reason and payload, to the quarantine table.
    """
    routed = I.route_messages(entries).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_batch(I.archive_rows(I.usable_posts(routed)), archive_path, batch_id)
        write_batch(I.quarantined(routed), quarantine_path, batch_id)
    finally:
        routed.unpersist()


def start_archive(entries: DataFrame, archive_path: str, quarantine_path: str,
                  checkpoint: str, trigger: Trigger = Trigger(), name: str | None = None) -> StreamingQuery:
    """Append every usable topic entry to the archive; quarantine the rest."""
    writer = (entries.writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: write_archive_batch(df, bid, archive_path, quarantine_path)))
    if name:
        writer = writer.queryName(name)
    return trigger.apply(writer).start()


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    return read_batches(spark, archive_path, POST)


def compact_archive(spark: SparkSession, archive_path: str, compact_path: str) -> int | None:
    """Fold the archive's newer micro-batches into well-sized files; run it daily, say, beside the stream."""
    return compact_batches(spark, archive_path, compact_path, POST)


def read_compacted_archive(spark: SparkSession, archive_path: str, compact_path: str) -> DataFrame:
    """The whole archive, opening only those micro-batches that are not folded yet."""
    return read_compacted(spark, archive_path, compact_path, POST)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    return read_batches(spark, quarantine_path, QUARANTINE)


# --------------------------------------------------------------------------- windows

def topic_posts(entries: DataFrame) -> DataFrame:
    """Every entry decoded to archive columns, whatever its id (for the metrics)."""
    return I.to_posts(I.decode_messages(entries, keep=()))


def write_window_batch(metrics: DataFrame, batch_id: int, keys: list[str], changelog_path: str,
                       latest_path: str | None) -> None:
    """Sink of a window stream for one micro-batch of updated windows.

    The changelog gets them under their batch id, and the table at
    ``latest_path`` its new latest rows, by day of the window.
    """
    metrics = metrics.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_batch(metrics, changelog_path, batch_id)
        if latest_path:
            merge_latest(metrics, latest_path, keys, F.date_format("window_start", "yyyy-MM-dd"), batch_id)
    finally:
        metrics.unpersist()


def _start_windows(metrics: DataFrame, key: str, changelog_path: str, latest_path: str | None, checkpoint: str,
                   trigger: Trigger, name: str | None) -> StreamingQuery:
    keys = ["window_start", key]
    writer = (metrics.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: write_window_batch(df, bid, keys, changelog_path, latest_path)))
    if name:
        writer = writer.queryName(name)
    return trigger.apply(writer).start()


def start_lang_windows(entries: DataFrame, changelog_path: str, checkpoint: str,
                       duration: str = "1 minute", watermark: str | None = None,
                       trigger: Trigger = Trigger(), name: str | None = None,
                       latest_path: str | None = None) -> StreamingQuery:
    """Per window and language: entry count and mean text length.

    Every update goes to the changelog; with ``latest_path``, ``read_latest``
    gives the latest row of each window and language from there.
    """
    metrics = window_lang_metrics(topic_posts(entries), duration, watermark)
    return _start_windows(metrics, "lang", changelog_path, latest_path, checkpoint, trigger, name)


def start_user_windows(entries: DataFrame, changelog_path: str, checkpoint: str,
                       duration: str = "1 minute", watermark: str | None = None,
                       trigger: Trigger = Trigger(), name: str | None = None,
                       latest_path: str | None = None) -> StreamingQuery:
    """Per window and username: mean text length, kept like those of ``start_lang_windows``."""
    metrics = window_user_avg_length(topic_posts(entries), duration, watermark)
    return _start_windows(metrics, "username", changelog_path, latest_path, checkpoint, trigger, name)


def read_changelog(spark: SparkSession, changelog_path: str, schema: T.StructType) -> DataFrame:
    """Every update row with the batch id that emitted it."""
    return read_batches(spark, changelog_path, schema, with_batch_id=True)


def latest_lang_windows(spark: SparkSession, changelog_path: str) -> DataFrame:
    """Current value of every (window, language)."""
    return latest_per_key(read_changelog(spark, changelog_path, LANG_WINDOW), ["window_start", "lang"])


def latest_user_windows(spark: SparkSession, changelog_path: str) -> DataFrame:
    """Current value of every (window, username)."""
    return latest_per_key(read_changelog(spark, changelog_path, USER_WINDOW), ["window_start", "username"])


# --------------------------------------------------------------------------- together

@dataclass
class TopicJobPaths:
    """Tables and checkpoints of the three topic jobs under one root folder."""

    root: str

    def __post_init__(self):
        self.root = self.root.rstrip("/")

    @property
    def archive(self) -> str:
        return f"{self.root}/tables/posts_archive"

    @property
    def archive_compacted(self) -> str:
        return f"{self.root}/tables/posts_archive_compacted"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/tables/topic_quarantine"

    @property
    def lang_changelog(self) -> str:
        return f"{self.root}/tables/lang_window_changelog"

    @property
    def user_changelog(self) -> str:
        return f"{self.root}/tables/user_window_changelog"

    @property
    def lang_latest(self) -> str:
        return f"{self.root}/tables/lang_window_latest"

    @property
    def user_latest(self) -> str:
        return f"{self.root}/tables/user_window_latest"

    @property
    def scores(self) -> str:
        return f"{self.root}/tables/posts_sentiment"

    @property
    def keywords_latest(self) -> str:
        return f"{self.root}/tables/keyword_sentiment_latest"

    def checkpoint(self, job: str) -> str:
        return f"{self.root}/checkpoints/{job}"


def run_streams(source, paths: TopicJobPaths, duration: str = "1 minute",
                watermark: str | None = None, trigger: Trigger = Trigger(),
                await_any: bool = False) -> list[StreamingQuery]:
    """Start the archive and both window jobs from one source definition.

    ``source`` is a function returning the topic stream; each job reads it on
    its own and resumes from its own checkpoint, so one job can be restarted or
    fall behind without touching the others. Wait on them with
    ``spark.streams.awaitAnyTermination()``, or pass ``await_any`` to block
    until the first of them ends.
    """
    queries = [
        start_archive(source(), paths.archive, paths.quarantine, paths.checkpoint("archive"), trigger),
        start_lang_windows(source(), paths.lang_changelog, paths.checkpoint("lang_windows"),
                           duration, watermark, trigger, latest_path=paths.lang_latest),
        start_user_windows(source(), paths.user_changelog, paths.checkpoint("user_windows"),
                           duration, watermark, trigger, latest_path=paths.user_latest),
    ]
    if await_any:
        queries[0].sparkSession.streams.awaitAnyTermination()
    return queries


# --------------------------------------------------------------------------- scoring

def start_scoring(entries: DataFrame, model, path: str, checkpoint: str,
                  trigger: Trigger = Trigger(), name: str | None = None) -> StreamingQuery:
    """Score usable topic entries as they arrive, into an exactly-once table.

    Every stage of the sentiment pipeline is row-wise, so the fitted model runs
    on the stream unchanged: new posts are scored once, instead of re-scoring
    the whole archive on every batch run.
    """
    routed = I.route_messages(entries)
    posts = I.archive_rows(I.usable_posts(routed))
    return stream_to_table(score_posts(model, posts), path, checkpoint, "append", trigger, name)


def read_scored(spark: SparkSession, path: str) -> DataFrame:
    return read_batches(spark, path, SCORED_POST)


def start_keyword_sentiment(entries: DataFrame, model, latest_path: str, checkpoint: str, keywords=I.DEFAULT_KEYWORDS,
                            trigger: Trigger = Trigger(), name: str | None = None) -> StreamingQuery:
    """How posts on each keyword feel, hour by hour, as they arrive.

    ``read_latest`` gives the latest row of each hour and keyword from
    ``latest_path``. Late posts still update their hour.
    """
    felt = keyword_sentiment(model, I.usable_posts(I.route_messages(entries)), keywords)
    writer = (felt.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: merge_latest(df, latest_path, ["hour", "keyword"],
                                                         F.date_format("hour", "yyyy-MM-dd"), bid)))
    if name:
        writer = writer.queryName(name)
    return trigger.apply(writer).start()


# --------------------------------------------------------------------------- feed

def write_ingest_batch(statuses: DataFrame, batch_id: int, topic_path: str, errors_path: str,
                       keywords=I.DEFAULT_KEYWORDS, langs=I.DEFAULT_LANGS) -> None:
    """Sink of the feed ingestion stream for one micro-batch of raw statuses.

    Each output scans the batch for itself, which costs less than storing all raw statuses.
    """
    accepted, rejected = I.feed_ingest(statuses, keywords, langs)
    write_batch(I.serialize_messages(accepted), topic_path, batch_id)
    write_batch(rejected, errors_path, batch_id)


def start_feed_ingest(statuses: DataFrame, topic_path: str, errors_path: str, checkpoint: str,
                      keywords=I.DEFAULT_KEYWORDS, langs=I.DEFAULT_LANGS,
                      trigger: Trigger = Trigger()) -> StreamingQuery:
    """Validate, flatten and filter landed statuses continuously; publish and dead-letter."""
    writer = (statuses.writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: write_ingest_batch(df, bid, topic_path, errors_path,
                                                               keywords, langs)))
    return trigger.apply(writer).start()


def read_published(spark: SparkSession, topic_path: str) -> DataFrame:
    """Messages published by the ingestion stream, decoded back to flat messages."""
    text = read_batches(spark, topic_path, MESSAGE_TEXT)
    decoded = I.decode_messages(text, keep=())
    return decoded.select(*[
        parse_iso_instant(F.col("created_at"), offset_required=True).alias("created_at")
        if f.name == "created_at" else F.col(f.name)
        for f in FLAT_MESSAGE.fields])


def read_status_errors(spark: SparkSession, errors_path: str) -> DataFrame:
    return read_batches(spark, errors_path, STATUS_ERROR)


# --------------------------------------------------------------------------- payloads

def start_payload_copy(entries: DataFrame, path: str, checkpoint: str,
                       trigger: Trigger = Trigger()) -> StreamingQuery:
    """Copy ``partition, offset, value`` (payload as text) of every entry to a table."""
    return stream_to_table(entry_text(entries), path, checkpoint, "append", trigger)


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Entries copied by ``start_payload_copy``: partition, offset and payload text."""
    return read_batches(spark, path, PAYLOAD)
