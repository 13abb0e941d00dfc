"""Ingestion jobs: raw statuses to topic messages, topic entries to archive rows.

Validation, flattening and filtering are row-local, so these jobs never
shuffle: their cost grows linearly with the input and every partition is
processed independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.text import with_html_text
from postlens.functions.time import parse_iso_instant
from postlens.operators import ingest as I
from postlens.operators.reports import hashtags_by_hour
from postlens.operators.windows import watermark_losses
from postlens.plans.common import prepare
from postlens.schemas import FLAT_MESSAGE, TOPIC_ENTRY
from postlens.session import run_dir
from postlens.sources.corpus import read_labeled
from postlens.sources.messages import read_topics, write_messages
from postlens.sources.statuses import read_statuses as read_status_table
from postlens.sources.tables import read_posts, table_path


def _statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_status_table(spark, table_path(data_dir, "statuses"))


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(TOPIC_ENTRY).parquet(table_path(data_dir, "feed_messages"))


def read_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed statuses under the declared nested schema."""
    prepare(spark)
    return _statuses(spark, data_dir)


def read_labeled_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled corpus: ``target`` and ``text`` of every row."""
    prepare(spark)
    return read_labeled(spark, table_path(data_dir, "labeled_posts"))


def html_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain text of every status body."""
    prepare(spark)
    statuses = _statuses(spark, data_dir).select("id", "content")
    return with_html_text(statuses, "content", "content_txt")


def normalize_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every status flattened to the ten message fields."""
    prepare(spark)
    return I.normalize_status(_statuses(spark, data_dir))


def keyword_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened statuses that mention a tracked keyword."""
    prepare(spark)
    kept = I.keyword_filter(I.normalize_status(_statuses(spark, data_dir)))
    return kept.select("id", "content", "hashtags")


def language_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened statuses in an allowed language."""
    prepare(spark)
    return I.language_filter(I.normalize_status(_statuses(spark, data_dir))).select("id", "language")


def dead_letter_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statuses rejected by validation, with reason and payload."""
    prepare(spark)
    return I.dead_letter_statuses(_statuses(spark, data_dir))


def ingest_statuses(statuses: DataFrame, topic_path: str, errors_path: str,
                    keywords=I.DEFAULT_KEYWORDS, langs=I.DEFAULT_LANGS) -> None:
    """The ingestion job over a batch of statuses.

    Appends rejected rows (reason and payload) as JSON lines to ``errors_path``
    and every accepted message as one JSON text line to ``topic_path``, as a
    topic would receive them. Each output scans the statuses for itself, which
    costs less than storing all of them. Read the messages back with
    ``read_topic_messages``.
    """
    accepted, rejected = I.feed_ingest(statuses, keywords, langs)
    rejected.write.mode("append").json(errors_path)
    I.serialize_messages(accepted).write.mode("append").text(topic_path)


def read_topic_messages(spark: SparkSession, topic_path: str) -> DataFrame:
    """Published JSON messages read back as flat messages with a typed time."""
    decoded = I.decode_messages(spark.read.text(topic_path), keep=())
    return decoded.withColumn(
        "created_at", parse_iso_instant(F.col("created_at"), offset_required=True))


def feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid statuses in wanted languages that mention a keyword, as flat messages.

    The job writes the accepted messages and the rejected rows once; the result
    is the published messages read back, not a second run of the ingestion.
    """
    prepare(spark)
    out = run_dir(spark, "feed_ingest")
    ingest_statuses(_statuses(spark, data_dir), f"{out}/topic", f"{out}/errors")
    return read_topic_messages(spark, f"{out}/topic")


def current_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current row of every post that the feed delivered, however often it came."""
    prepare(spark)
    return I.current_posts(_statuses(spark, data_dir))


def publish_feed(statuses: DataFrame, kafka: dict[str, str] | None = None, path: str | None = None,
                 keywords=I.DEFAULT_KEYWORDS, langs=I.DEFAULT_LANGS) -> None:
    """Ingest statuses and send accepted posts and rejected statuses to their topics.

    One write sends both, to the broker that ``kafka`` names or to files under ``path``.
    """
    write_messages(I.topic_entries(statuses, keywords, langs), kafka=kafka, path=path)


def read_feed_topics(spark: SparkSession, path: str) -> DataFrame:
    """Both topics that ``publish_feed`` wrote to files: ``topic``, ``error`` and the ten message fields.

    An error has its reason and no fields, a post its fields and no error.
    """
    entries = read_topics(spark, path)
    failed = F.col("topic") == I.ERRORS_TOPIC
    errors = (entries.where(failed)
              .select("topic", F.get_json_object("value", "$.error").alias("error")))
    posts = I.decode_messages(entries.where(~failed), keep=("topic",)).withColumn(
        "created_at", parse_iso_instant(F.col("created_at"), offset_required=True))
    both = errors.unionByName(posts, allowMissingColumns=True)
    return both.select("topic", "error", *(F.col(f.name).cast(f.dataType) for f in FLAT_MESSAGE))


def feed_to_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw statuses published to the post and the error topic, read back from there."""
    prepare(spark)
    path = f"{run_dir(spark, 'feed_to_topics')}/topics"
    publish_feed(_statuses(spark, data_dir), path=path)
    return read_feed_topics(spark, path)


def ingest_to_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statuses through ingestion, the topic (as JSON text) and decoding, to archive rows."""
    prepare(spark)
    out = run_dir(spark, "ingest_to_archive")
    ingest_statuses(_statuses(spark, data_dir), f"{out}/topic", f"{out}/errors")
    return I.archive_rows(I.to_posts(I.decode_messages(spark.read.text(f"{out}/topic"), keep=())))


def statuses_to_hashtag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly hashtag report over the archive rows ingested from raw statuses."""
    return hashtags_by_hour(ingest_to_archive(spark, data_dir))


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each topic entry's payload parsed into the ten message fields."""
    prepare(spark)
    return I.decode_messages(_entries(spark, data_dir))


def to_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every decoded topic entry as an archive row, keyed by partition and offset."""
    prepare(spark)
    return I.to_posts(I.decode_messages(_entries(spark, data_dir)), keep=("partition", "offset"))


def dead_letter_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic entries that are not usable post messages."""
    prepare(spark)
    return I.dead_letter_messages(_entries(spark, data_dir))


def watermark_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late posts that watermarks of several lengths would lose, per day of the topic."""
    prepare(spark)
    messages = I.decode_messages(_entries(spark, data_dir), keep=("timestamp",))
    return watermark_losses(I.to_posts(messages, keep=("timestamp",)))


def publish_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive rows serialised as topic messages."""
    prepare(spark)
    return I.publish_messages(read_posts(spark, data_dir))


# ----------------------------------------------------------------------------- SQL

LANGUAGE_FILTER_SQL = """
SELECT id, language
FROM (SELECT id, CASE WHEN language IS NULL OR language = '' THEN 'und' ELSE language END AS language
      FROM statuses)
WHERE language IN ('en', 'fr', 'und')
"""

LABELED_CORPUS_SQL = """
SELECT target, text FROM labeled_posts
"""

# Topic decoding stated in plain SQL over ``feed_messages``: a payload is used
# only when it is a JSON object; counts must be JSON integers; a time must be
# ISO-8601 with 'Z' or an offset.

_DECODED = """
WITH e AS (SELECT partition, "offset", decode(value) AS v FROM feed_messages),
o AS (SELECT partition, "offset", v,
             CASE WHEN coalesce(json_valid(v), false) THEN json_type(v) = 'OBJECT' ELSE false END AS is_obj
      FROM e),
m AS (
  SELECT partition, "offset", v AS payload, is_obj,
    CASE WHEN is_obj THEN json_extract_string(v, '$.id') END AS id,
    CASE WHEN is_obj THEN json_extract_string(v, '$.created_at') END AS created_at,
    CASE WHEN is_obj THEN json_extract_string(v, '$.username') END AS username,
    CASE WHEN is_obj THEN json_extract_string(v, '$.user_id') END AS user_id,
    CASE WHEN is_obj THEN json_extract_string(v, '$.language') END AS language,
    CASE WHEN is_obj THEN json_extract_string(v, '$.content_html') END AS content_html,
    CASE WHEN is_obj THEN json_extract_string(v, '$.content') END AS content,
    CASE WHEN is_obj AND json_type(v, '$.hashtags') = 'ARRAY'
         THEN CAST(json_extract(v, '$.hashtags') AS VARCHAR[]) END AS hashtags,
    CASE WHEN is_obj AND json_type(v, '$.favourites') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(v, '$.favourites') AS INTEGER) END AS favourites,
    CASE WHEN is_obj AND json_type(v, '$.reblogs') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(v, '$.reblogs') AS INTEGER) END AS reblogs
  FROM o),
p AS (
  SELECT partition, "offset", payload, is_obj, id,
    CASE WHEN regexp_full_match(trim(created_at),
           '\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}(:\\d{2}(\\.\\d{1,9})?)?(Z|[+-]\\d{2}:?\\d{2})')
         THEN TRY_CAST(trim(created_at) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS created_at,
    username, user_id, coalesce(language, 'und') AS lang, content AS content_txt,
    content_html, hashtags, favourites, reblogs
  FROM m)
"""

DECODE_MESSAGES_SQL = _DECODED + """
SELECT partition, "offset", id, created_at, username, user_id, language, content_html, content,
       hashtags, favourites, reblogs
FROM m
"""

TO_POSTS_SQL = _DECODED + """
SELECT partition, "offset", id, created_at, username, user_id, lang, content_txt, content_html,
       hashtags, favourites, reblogs
FROM p
"""

DEAD_LETTER_MESSAGES_SQL = _DECODED + """
SELECT partition, "offset", CASE WHEN NOT is_obj THEN 'corrupt' ELSE 'missing_id' END AS reason,
       payload
FROM p WHERE NOT is_obj OR id IS NULL
"""

ARCHIVED_MESSAGES_SQL = _DECODED + """
SELECT id, created_at, username, user_id, lang, content_txt, content_html, hashtags, favourites, reblogs
FROM p WHERE is_obj AND id IS NOT NULL
"""

MESSAGE_DAILY_LANG_SQL = _DECODED + """
SELECT CAST(created_at AS DATE) AS day, lang, count(*) AS posts_count
FROM p WHERE is_obj AND id IS NOT NULL GROUP BY 1, 2
"""

MESSAGE_LANG_WINDOW_SQL = _DECODED + """
SELECT date_trunc('minute', created_at) AS window_start,
       date_trunc('minute', created_at) + INTERVAL 1 MINUTE AS window_end,
       lang, count(*) AS posts_count, avg(coalesce(length(content_txt), 0)) AS avg_length
FROM p WHERE is_obj AND created_at IS NOT NULL GROUP BY 1, 2, 3
"""

MESSAGE_LANG_HOUR_WINDOW_SQL = _DECODED + """
SELECT date_trunc('hour', created_at) AS window_start,
       date_trunc('hour', created_at) + INTERVAL 1 HOUR AS window_end,
       lang, count(*) AS posts_count, avg(coalesce(length(content_txt), 0)) AS avg_length
FROM p WHERE is_obj AND created_at IS NOT NULL GROUP BY 1, 2, 3
"""

MESSAGE_USER_WINDOW_SQL = _DECODED + """
SELECT date_trunc('minute', created_at) AS window_start,
       date_trunc('minute', created_at) + INTERVAL 1 MINUTE AS window_end,
       username, avg(coalesce(length(content_txt), 0)) AS avg_length
FROM p WHERE is_obj AND created_at IS NOT NULL GROUP BY 1, 2, 3
"""

MESSAGE_PAYLOADS_SQL = """
SELECT partition, "offset", decode(value) AS value FROM feed_messages
"""

WATERMARK_LOSS_SQL = _DECODED.rstrip() + """,
c AS (SELECT f."timestamp" AT TIME ZONE 'UTC' AS arrived, p.created_at
      FROM p JOIN feed_messages f USING (partition, "offset") WHERE p.created_at IS NOT NULL),
n AS (SELECT arrived, created_at, max(created_at) OVER (ORDER BY arrived RANGE BETWEEN UNBOUNDED PRECEDING
                                                        AND INTERVAL 1 MICROSECOND PRECEDING) AS newest FROM c)
SELECT CAST(arrived AS DATE) AS day, w AS watermark_min, count(*) AS n_posts,
       count(*) FILTER (WHERE created_at < newest - to_minutes(w)) AS n_lost
FROM n, (SELECT unnest([1, 10, 60, 1440]) AS w) GROUP BY 1, 2
"""
