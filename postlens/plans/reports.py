"""Batch reports over the post archive ``posts_archive``.

Each report reads the whole archive (repeated rows count each time), is
aggregated with partial aggregation before its shuffle, and overwrites its
report table. ``run_batch_reports`` computes all six archive reports of the
nightly job from one narrow, persisted projection of the archive.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators import reports as R
from postlens.operators import windows as W
from postlens.operators.influence import account_influence as rank_accounts
from postlens.operators.influence import mention_links
from postlens.operators.sentiment import scoring_input as scoring_rows
from postlens.plans.common import prepare, store_report
from postlens.sources.report_files import export_report_csv, read_report_csv
from postlens.sources.tables import read_posts, write_table
from postlens.schemas import POSTS_PER_DAY
from postlens.session import run_dir, table_dir

# Report table names of the nightly job.
REPORT_TABLES = {
    "active_users": "batch_active_users",
    "hashtags_by_hour": "batch_hashtag_by_hour",
    "top_hashtag": "batch_top_hashtag",
    "posts_per_day": "batch_posts_per_day",
    "avg_length_per_day": "batch_avg_len_per_day",
    "posts_by_lang_per_day": "batch_posts_by_lang_per_day",
}


def active_users_report(spark: SparkSession, data_dir: str, min_posts: int = 5) -> DataFrame:
    """Users with at least ``min_posts`` posts: count and mean text length."""
    prepare(spark)
    report = R.active_users(read_posts(spark, data_dir), min_posts)
    return store_report(spark, data_dir, report, REPORT_TABLES["active_users"], "active_users_report")


def hashtag_hour_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtag occurrences per UTC hour."""
    prepare(spark)
    report = R.hashtags_by_hour(read_posts(spark, data_dir))
    return store_report(spark, data_dir, report, REPORT_TABLES["hashtags_by_hour"], "hashtag_hour_report")


def top_hashtag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most used hashtag over the whole archive."""
    prepare(spark)
    report = R.top_hashtag(read_posts(spark, data_dir))
    return store_report(spark, data_dir, report, REPORT_TABLES["top_hashtag"], "top_hashtag_report")


def daily_posts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per UTC day."""
    prepare(spark)
    report = R.posts_per_day(read_posts(spark, data_dir))
    return store_report(spark, data_dir, report, REPORT_TABLES["posts_per_day"], "daily_posts_report")


def daily_avg_length_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean text length per UTC day."""
    prepare(spark)
    report = R.avg_length_per_day(read_posts(spark, data_dir))
    return store_report(spark, data_dir, report, REPORT_TABLES["avg_length_per_day"], "daily_avg_length_report")


def daily_lang_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per UTC day and language."""
    prepare(spark)
    report = R.posts_by_lang_per_day(read_posts(spark, data_dir))
    return store_report(spark, data_dir, report, REPORT_TABLES["posts_by_lang_per_day"], "daily_lang_report")


def lang_share_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's share of each UTC day's posts."""
    prepare(spark)
    return R.lang_share_per_day(read_posts(spark, data_dir))


def top_hashtags(spark: SparkSession, data_dir: str, n: int = 30, min_count: int = 1) -> DataFrame:
    """The ``n`` most used hashtags with their counts."""
    prepare(spark)
    return R.top_hashtags(read_posts(spark, data_dir), n=n, min_count=min_count)


def top_hashtags_approx(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    """Approximate top hashtags from a mergeable frequent-items sketch."""
    prepare(spark)
    return R.top_hashtags_approx(read_posts(spark, data_dir), n=n)


def trending_hashtags(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Each day's fastest-rising hashtags, against the week before."""
    prepare(spark)
    return R.trending_hashtags(read_posts(spark, data_dir), n)


def account_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account's influence in the network of mentions."""
    prepare(spark)
    return rank_accounts(mention_links(read_posts(spark, data_dir)), f"{run_dir(spark, 'account_influence')}/steps")


def with_time_and_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post with its UTC day, hour bucket and text length."""
    prepare(spark)
    return R.with_time_and_length(read_posts(spark, data_dir)).select(
        "id", "created_at", "day", "hour", "post_len")


def explode_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One lower-cased row per hashtag occurrence."""
    prepare(spark)
    return R.explode_hashtags(read_posts(spark, data_dir))


def scoring_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts that can be scored, with ``text``."""
    prepare(spark)
    return scoring_rows(read_posts(spark, data_dir))


def archive_lang_window_metrics(spark: SparkSession, data_dir: str, duration: str = "1 minute") -> DataFrame:
    """Per window and language over the stored archive, in one batch run."""
    prepare(spark)
    return W.window_lang_metrics(read_posts(spark, data_dir), duration)


def archive_user_window_avg_length(spark: SparkSession, data_dir: str,
                                   duration: str = "1 minute") -> DataFrame:
    """Per window and username over the stored archive, in one batch run."""
    prepare(spark)
    return W.window_user_avg_length(read_posts(spark, data_dir), duration)


def report_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the daily post counts as CSV and load the export back."""
    prepare(spark)
    path = f"{table_dir(spark, data_dir, 'report_csv_export')}/posts_per_day_csv"
    export_report_csv(R.posts_per_day(read_posts(spark, data_dir)), path)
    return read_report_csv(spark, path, POSTS_PER_DAY)


def run_batch_reports(spark: SparkSession, posts: DataFrame, out_dir: str,
                      min_posts: int = 5) -> dict[str, str]:
    """The nightly job: compute the six archive reports and overwrite their tables.

    The archive is scanned once into a narrow projection that is persisted (in
    memory, spilling to disk): username, language, hashtags and the derived day,
    hour and text length -- the text itself is reduced to its length before
    caching. All six reports read that projection. Returns the path of each
    written table.
    """
    prepare(spark)
    narrow = (R.with_time_and_length(posts.select("created_at", "username", "lang", "content_txt",
                                                  "hashtags"))
              .select("day", "hour", "username", "lang", "post_len", "hashtags")
              .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        reports = {
            "active_users": R.active_users(narrow, min_posts),
            "hashtags_by_hour": R.hashtags_by_hour(narrow),
            "top_hashtag": R.top_hashtag(narrow),
            "posts_per_day": R.posts_per_day(narrow),
            "avg_length_per_day": R.avg_length_per_day(narrow),
            "posts_by_lang_per_day": R.posts_by_lang_per_day(narrow),
        }
        paths = {}
        for name, df in reports.items():
            paths[name] = f"{out_dir.rstrip('/')}/{REPORT_TABLES[name]}"
            write_table(df, paths[name], mode="overwrite")
        return paths
    finally:
        narrow.unpersist()


def batch_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nightly job over the archive; its six report tables read back as one.

    ``report`` names the table a row is from; columns that a report lacks are null.
    """
    paths = run_batch_reports(spark, read_posts(spark, data_dir), table_dir(spark, data_dir, "batch_report_job"))
    tables = [spark.read.parquet(path).withColumn("report", F.lit(REPORT_TABLES[name].removeprefix("batch_")))
              for name, path in paths.items()]
    keys = {"username": "name", "hashtag": "name", "lang": "name"}
    joined = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                    (table.withColumnsRenamed(keys) for table in tables))
    return joined.select("report", "day", "hour", "name", "posts_count", "avg_len")


# ----------------------------------------------------------------------------- SQL
# The same reports stated in plain SQL over the ``posts_archive`` table, with
# times taken in UTC.

ACTIVE_USERS_SQL = """
SELECT username, count(*) AS posts_count, avg(coalesce(length(content_txt), 0)) AS avg_len
FROM posts_archive GROUP BY username HAVING count(*) >= 5
"""

HASHTAG_HOUR_SQL = """
SELECT date_trunc('hour', created_at AT TIME ZONE 'UTC') AS hour, lower(tag) AS hashtag,
       count(*) AS posts_count
FROM (SELECT created_at, unnest(hashtags) AS tag FROM posts_archive)
WHERE tag IS NOT NULL AND tag <> ''
GROUP BY 1, 2
"""

TOP_HASHTAG_SQL = """
SELECT lower(tag) AS hashtag, count(*) AS posts_count
FROM (SELECT unnest(hashtags) AS tag FROM posts_archive)
WHERE tag IS NOT NULL AND tag <> ''
GROUP BY 1 ORDER BY posts_count DESC, hashtag ASC LIMIT 1
"""

TOP_HASHTAGS_SQL = """
SELECT lower(tag) AS hashtag, count(*) AS n
FROM (SELECT unnest(hashtags) AS tag FROM posts_archive)
WHERE tag IS NOT NULL AND tag <> ''
GROUP BY 1 ORDER BY n DESC, hashtag ASC LIMIT 30
"""

TRENDING_HASHTAGS_SQL = """
WITH timed AS (SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, hashtags FROM posts_archive WHERE created_at IS NOT NULL),
days AS (SELECT day, lower(tag) AS hashtag, count(*) AS posts_count
         FROM (SELECT day, unnest(hashtags) AS tag FROM timed) WHERE tag <> '' GROUP BY 1, 2),
weeks AS (SELECT d.day, d.hashtag, any_value(d.posts_count) AS posts_count, CAST(coalesce(sum(w.posts_count), 0) AS BIGINT) AS prev_week
          FROM days d LEFT JOIN days w ON w.hashtag = d.hashtag AND w.day BETWEEN d.day - 7 AND d.day - 1 GROUP BY 1, 2),
ranked AS (SELECT day, row_number() OVER (PARTITION BY day ORDER BY 7 * posts_count - prev_week DESC, hashtag) AS rank,
                  hashtag, posts_count, prev_week FROM weeks
           WHERE 7 * posts_count > prev_week AND day >= (SELECT min(day) FROM timed) + 7)
SELECT * FROM ranked WHERE rank <= 10
"""

POSTS_PER_DAY_SQL = """
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS posts_count
FROM posts_archive GROUP BY 1
"""

AVG_LENGTH_PER_DAY_SQL = """
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day,
       avg(coalesce(length(content_txt), 0)) AS avg_len
FROM posts_archive GROUP BY 1
"""

POSTS_BY_LANG_PER_DAY_SQL = """
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, lang, count(*) AS posts_count
FROM posts_archive GROUP BY 1, 2
"""

LANG_SHARE_PER_DAY_SQL = """
SELECT day, lang, posts_count,
       CAST(posts_count AS DOUBLE) / CAST(sum(posts_count) OVER (PARTITION BY day) AS DOUBLE) AS share
FROM (SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, lang, count(*) AS posts_count
      FROM posts_archive GROUP BY 1, 2)
"""

WITH_TIME_AND_LENGTH_SQL = """
SELECT id, created_at AT TIME ZONE 'UTC' AS created_at,
       CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day,
       date_trunc('hour', created_at AT TIME ZONE 'UTC') AS hour,
       CAST(coalesce(length(content_txt), 0) AS INTEGER) AS post_len
FROM posts_archive
"""

EXPLODE_HASHTAGS_SQL = """
SELECT id, created_at, lower(tag) AS hashtag
FROM (SELECT id, created_at AT TIME ZONE 'UTC' AS created_at, unnest(hashtags) AS tag FROM posts_archive)
WHERE tag IS NOT NULL AND tag <> ''
"""

SCORING_INPUT_SQL = """
SELECT id, created_at AT TIME ZONE 'UTC' AS created_at, username, lang, content_txt AS text
FROM posts_archive WHERE content_txt IS NOT NULL
"""

LANG_WINDOW_METRICS_SQL = """
SELECT date_trunc('minute', created_at AT TIME ZONE 'UTC') AS window_start,
       date_trunc('minute', created_at AT TIME ZONE 'UTC') + INTERVAL 1 MINUTE AS window_end,
       lang, count(*) AS posts_count, avg(coalesce(length(content_txt), 0)) AS avg_length
FROM posts_archive WHERE created_at IS NOT NULL
GROUP BY 1, 2, 3
"""

USER_WINDOW_AVG_LENGTH_SQL = """
SELECT date_trunc('minute', created_at AT TIME ZONE 'UTC') AS window_start,
       date_trunc('minute', created_at AT TIME ZONE 'UTC') + INTERVAL 1 MINUTE AS window_end,
       username, avg(coalesce(length(content_txt), 0)) AS avg_length
FROM posts_archive WHERE created_at IS NOT NULL
GROUP BY 1, 2, 3
"""

BATCH_REPORTS_SQL = f"""
SELECT 'active_users' AS report, CAST(NULL AS DATE) AS day, CAST(NULL AS TIMESTAMP) AS hour, username AS name,
       posts_count, avg_len FROM ({ACTIVE_USERS_SQL})
UNION ALL SELECT 'hashtag_by_hour', NULL, hour, hashtag, posts_count, NULL FROM ({HASHTAG_HOUR_SQL})
UNION ALL SELECT 'top_hashtag', NULL, NULL, hashtag, posts_count, NULL FROM ({TOP_HASHTAG_SQL})
UNION ALL SELECT 'posts_per_day', day, NULL, NULL, posts_count, NULL FROM ({POSTS_PER_DAY_SQL})
UNION ALL SELECT 'avg_len_per_day', day, NULL, NULL, NULL, avg_len FROM ({AVG_LENGTH_PER_DAY_SQL})
UNION ALL SELECT 'posts_by_lang_per_day', day, NULL, lang, posts_count, NULL FROM ({POSTS_BY_LANG_PER_DAY_SQL})
"""
