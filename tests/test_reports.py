"""Archive reports against plain SQL over the same tables, plus their laws."""

import pytest

from postlens.operators import reports as R
from postlens.plans import reports as P
from tests.conftest import assert_same_rows

CASES = [
    (P.active_users_report, P.ACTIVE_USERS_SQL),
    (P.hashtag_hour_report, P.HASHTAG_HOUR_SQL),
    (P.top_hashtag_report, P.TOP_HASHTAG_SQL),
    (P.top_hashtags, P.TOP_HASHTAGS_SQL),
    (P.daily_posts_report, P.POSTS_PER_DAY_SQL),
    (P.daily_avg_length_report, P.AVG_LENGTH_PER_DAY_SQL),
    (P.daily_lang_report, P.POSTS_BY_LANG_PER_DAY_SQL),
    (P.lang_share_per_day, P.LANG_SHARE_PER_DAY_SQL),
    (P.with_time_and_length, P.WITH_TIME_AND_LENGTH_SQL),
    (P.explode_hashtags, P.EXPLODE_HASHTAGS_SQL),
    (P.scoring_input, P.SCORING_INPUT_SQL),
    (P.archive_lang_window_metrics, P.LANG_WINDOW_METRICS_SQL),
    (P.archive_user_window_avg_length, P.USER_WINDOW_AVG_LENGTH_SQL),
    (P.report_csv_export, P.POSTS_PER_DAY_SQL),
    (P.trending_hashtags, P.TRENDING_HASHTAGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES[:8], ids=[c[0].__name__ for c in CASES[:8]])
def test_report_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), sql, odd)


def test_nightly_job_writes_all_reports_and_overwrites(spark, sf001, tmp_dir):
    from postlens.sources.tables import read_posts
    posts = read_posts(spark, sf001)
    P.run_batch_reports(spark, posts, tmp_dir)
    paths = P.run_batch_reports(spark, posts, tmp_dir)
    sql = {
        "active_users": P.ACTIVE_USERS_SQL,
        "hashtags_by_hour": P.HASHTAG_HOUR_SQL,
        "top_hashtag": P.TOP_HASHTAG_SQL,
        "posts_per_day": P.POSTS_PER_DAY_SQL,
        "avg_length_per_day": P.AVG_LENGTH_PER_DAY_SQL,
        "posts_by_lang_per_day": P.POSTS_BY_LANG_PER_DAY_SQL,
    }
    assert set(paths) == set(sql)
    for name, path in paths.items():
        assert_same_rows(spark.read.parquet(path), sql[name], sf001)


def test_daily_counts_sum_to_archive_rows(spark, sf001):
    total = spark.read.parquet(f"{sf001}/posts_archive.parquet").count()
    assert sum(r.posts_count for r in P.daily_posts_report(spark, sf001).collect()) == total
    by_lang = P.daily_lang_report(spark, sf001).groupBy("day").sum("posts_count").collect()
    per_day = {r.day: r.posts_count for r in P.daily_posts_report(spark, sf001).collect()}
    assert {r[0]: r[1] for r in by_lang} == per_day
    top = P.top_hashtags(spark, sf001).first()
    assert tuple(P.top_hashtag_report(spark, sf001).first()) == (top.hashtag, top.n)


def test_approximate_top_hashtags_over_many_partitions(spark):
    tags = [["Ai"] * (i % 3) + [f"t{i % 7}"] for i in range(300)]
    posts = spark.createDataFrame([(row,) for row in tags], "hashtags array<string>").repartition(80)
    found = R.top_hashtags_approx(posts, n=8).collect()
    assert {(r.hashtag, r.n) for r in found} == {(r.hashtag, r.n) for r in R.top_hashtags(posts, n=8).collect()}
    assert R.top_hashtags_approx(posts.limit(0)).count() == 0
