"""Batch reports over the post archive.

All aggregates are declared with ``groupBy().agg()``: Spark aggregates each
partition first (map-side partial aggregation) and shuffles one row per key and
partition, so a hot account or tag that holds a third of the rows costs no more
shuffle than a cold one. Days and hours are UTC buckets; the session time zone
must be UTC (``postlens.session.use_utc``). When the input already carries
``day``, ``hour`` and ``post_len`` (``with_time_and_length``) they are used as
they are, so a narrow persisted projection can feed every report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.text import code_point_length

# Groups in which the sketches of scan tasks are merged before the last merge.
SKETCH_GROUPS = 64


def _post_len(posts: DataFrame) -> Column:
    """Text length: the ``post_len`` column when present, else computed."""
    if "post_len" in posts.columns:
        return F.col("post_len")
    return code_point_length(F.col("content_txt"))


def _day(posts: DataFrame) -> Column:
    return F.col("day") if "day" in posts.columns else F.to_date("created_at")


def _hour(posts: DataFrame) -> Column:
    return F.col("hour") if "hour" in posts.columns else F.date_trunc("hour", F.col("created_at"))


def with_time_and_length(posts: DataFrame) -> DataFrame:
    """Add ``day`` (UTC date), ``hour`` (time truncated to the UTC hour) and
    ``post_len`` (code points of ``content_txt``, 0 when null)."""
    return posts.select(
        "*",
        F.to_date("created_at").alias("day"),
        F.date_trunc("hour", F.col("created_at")).alias("hour"),
        code_point_length(F.col("content_txt")).alias("post_len"),
    )


def explode_hashtags(posts: DataFrame, keep: tuple[str, ...] = ("id", "created_at")) -> DataFrame:
    """One lower-cased row per hashtag occurrence.

    Null and '' elements give no row; there is no trimming and no de-duplication
    within a post, so ['AI', 'ai'] gives two 'ai' rows.
    """
    return (posts.select(*keep, F.explode("hashtags").alias("tag"))
            .where(F.col("tag").isNotNull() & (F.col("tag") != ""))
            .select(*keep, F.lower("tag").alias("hashtag")))


def active_users(posts: DataFrame, min_posts: int = 5) -> DataFrame:
    """Posts and mean length per username, kept when posts_count >= min_posts."""
    return (posts.groupBy("username")
            .agg(F.count(F.lit(1)).alias("posts_count"),
                 F.avg(_post_len(posts)).alias("avg_len"))
            .where(F.col("posts_count") >= min_posts))


def hashtags_by_hour(posts: DataFrame) -> DataFrame:
    """Hashtag occurrences per UTC clock hour (a null time is a null hour)."""
    if "hour" in posts.columns:
        tags = explode_hashtags(posts, keep=("hour",))
    else:
        tags = explode_hashtags(posts.withColumn("hour", _hour(posts)), keep=("hour",))
    return tags.groupBy("hour", "hashtag").agg(F.count(F.lit(1)).alias("posts_count"))


def posts_per_day(posts: DataFrame) -> DataFrame:
    """Posts per UTC day; days without posts have no row, a null day has one."""
    return posts.groupBy(_day(posts).alias("day")).agg(F.count(F.lit(1)).alias("posts_count"))


def avg_length_per_day(posts: DataFrame) -> DataFrame:
    """Mean text length per UTC day, null text counting as length 0."""
    return (posts.groupBy(_day(posts).alias("day"))
            .agg(F.avg(_post_len(posts)).alias("avg_len")))


def posts_by_lang_per_day(posts: DataFrame) -> DataFrame:
    """Posts per UTC day and exact language value."""
    return (posts.groupBy(_day(posts).alias("day"), "lang")
            .agg(F.count(F.lit(1)).alias("posts_count")))


def lang_share_per_day(posts: DataFrame) -> DataFrame:
    """Posts per day and language, with each language's share of the day.

    The window runs over the aggregated rows (days x languages), never over
    posts, so it stays small at any archive size.
    """
    per_lang = posts_by_lang_per_day(posts)
    day_total = F.sum("posts_count").over(Window.partitionBy("day"))
    return per_lang.withColumn("share", F.col("posts_count") / day_total)


def hashtag_counts(posts: DataFrame) -> DataFrame:
    """Occurrences per lower-cased hashtag over all rows."""
    return (explode_hashtags(posts, keep=())
            .groupBy("hashtag").agg(F.count(F.lit(1)).alias("posts_count")))


def top_hashtags(posts: DataFrame, n: int = 30, min_count: int = 1,
                 ascending: bool = False, count_col: str = "n") -> DataFrame:
    """The ``n`` most used hashtags with count >= ``min_count``.

    Ties go to the tag first in code-point order. The sort and limit compile to
    a per-partition top-n and a merge of ``n`` rows per partition, never a full
    sort. ``ascending`` re-sorts the result for display.
    """
    counts = hashtag_counts(posts).where(F.col("posts_count") >= min_count)
    top = (counts.orderBy(F.col("posts_count").desc(), F.col("hashtag").asc())
           .limit(n)
           .select("hashtag", F.col("posts_count").alias(count_col)))
    if ascending:
        top = top.orderBy(F.col(count_col).asc(), F.col("hashtag").desc())
    return top


def top_hashtag(posts: DataFrame) -> DataFrame:
    """The single most used hashtag (no row when there are none)."""
    return top_hashtags(posts, n=1, count_col="posts_count")


def top_hashtags_approx(posts: DataFrame, n: int = 30, max_items_tracked: int = 10000) -> DataFrame:
    """Approximate top-``n`` hashtags with estimated counts, in bounded memory.

    A frequent-items sketch is built per partition. The sketches are merged in
    SKETCH_GROUPS groups first, so that the last merge reads a fixed number of
    them however large the archive is. Memory is bounded by ``max_items_tracked``
    whatever the number of distinct tags, and the count error is a small fraction
    of all occurrences.
    """
    tracked = int(max_items_tracked)
    sketches = (explode_hashtags(posts, keep=())
                .withColumn("part", F.spark_partition_id() % SKETCH_GROUPS).groupBy("part")
                .agg(F.expr(f"approx_top_k_accumulate(hashtag, {tracked})").alias("sketch")))
    # Grouped by a constant, because an empty archive has no sketch to merge.
    top = (sketches.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"))
           .select(F.expr(f"approx_top_k_estimate(sketch, {int(n)})").alias("top")))
    return top.select(F.inline("top")).select(F.col("item").alias("hashtag"),
                                             F.col("count").cast("bigint").alias("n"))


def trending_hashtags(posts: DataFrame, n: int = 10) -> DataFrame:
    """Per UTC day, the ``n`` tags that rose most against the seven days before.

    A tag's rise is seven times its occurrences of the day less those of the week
    before. Only rises above 0 count, and ties go to the tag first in code-point
    order. The first seven days of the archive have no full week before them.
    """
    timed = posts.where("created_at is not null")
    first = timed.agg(F.to_date(F.min("created_at"))).first()[0]
    days = (explode_hashtags(timed.withColumn("day", F.to_date("created_at")), keep=("day",))
            .groupBy("day", "hashtag").agg(F.count(F.lit(1)).alias("posts_count")))
    week = Window.partitionBy("hashtag").orderBy(F.unix_date("day")).rangeBetween(-7, -1)
    rise = 7 * F.col("posts_count") - F.col("prev_week")
    rank = F.row_number().over(Window.partitionBy("day").orderBy(rise.desc(), "hashtag"))
    return (days.withColumn("prev_week", F.coalesce(F.sum("posts_count").over(week), F.lit(0)))
            .where((rise > 0) & (F.datediff("day", F.lit(first)) >= 7))
            .withColumn("rank", rank).where(F.col("rank") <= n)
            .select("day", "rank", "hashtag", "posts_count", "prev_week"))
