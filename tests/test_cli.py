"""The command line runs the nightly report, training and scoring jobs."""

import json

from postlens import cli
from tests.conftest import assert_same_rows


def test_reports_train_and_score(spark, sf0001, tmp_dir, capsys):
    from postlens.plans import reports as P
    cli.main(["reports", "--posts", f"{sf0001}/posts_archive.parquet", "--out", f"{tmp_dir}/reports"])
    paths = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert_same_rows(spark.read.parquet(paths["posts_per_day"]), P.POSTS_PER_DAY_SQL, sf0001)
    cli.main(["train", "--corpus", f"{sf0001}/labeled_posts.parquet", "--model", f"{tmp_dir}/model"])
    metrics = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert metrics["n_train"] + metrics["n_test"] > 0
    cli.main(["score", "--posts", f"{sf0001}/posts_archive.parquet", "--model", f"{tmp_dir}/model",
              "--out", f"{tmp_dir}/scored", "--daily-csv", f"{tmp_dir}/daily"])
    scored = spark.read.parquet(f"{tmp_dir}/scored")
    assert scored.count() == spark.read.parquet(f"{sf0001}/posts_archive.parquet").where(
        "content_txt IS NOT NULL").count()
    daily = spark.read.option("header", "true").csv(f"{tmp_dir}/daily")
    assert daily.columns == ["day", "n_posts", "n_pos", "n_neg", "n_neu", "avg_prob_pos"]
    cli.main(["charts", "--scored", f"{tmp_dir}/scored", "--posts", f"{sf0001}/posts_archive.parquet",
              "--out", f"{tmp_dir}/charts"])
    dist = spark.read.option("header", "true").csv(f"{tmp_dir}/charts/sentiment_dist")
    assert sum(int(r.n) for r in dist.collect()) == scored.count()
    import os
    parts = [f for f in os.listdir(f"{tmp_dir}/charts/top_hashtags") if f.endswith(".csv")]
    assert len(parts) == 1
    tags = spark.read.option("header", "true").csv(f"{tmp_dir}/charts/top_hashtags")
    assert tags.columns == ["hashtag", "n"] and 0 < tags.count() <= 30


def test_ingest_batch(spark, sf0001, tmp_dir):
    cli.main(["ingest", "--statuses", f"{sf0001}/statuses.parquet", "--format", "parquet",
              "--topic", f"{tmp_dir}/topic", "--errors", f"{tmp_dir}/errors"])
    assert spark.read.text(f"{tmp_dir}/topic").count() > 0


def test_train_with_keyed_split(spark, sf0001, tmp_dir, capsys):
    cli.main(["train", "--corpus", f"{sf0001}/labeled_posts.parquet", "--model", f"{tmp_dir}/model",
              "--split-by-text"])
    metrics = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    n = spark.read.parquet(f"{sf0001}/labeled_posts.parquet").where(
        "target IN (0, 4) AND text IS NOT NULL").count()
    assert metrics["n_train"] + metrics["n_test"] == n


def test_streams_once_over_landed_dumps(spark, sf0001, tmp_dir):
    from postlens.plans.ingest import ARCHIVED_MESSAGES_SQL
    from postlens.sources.tables import stream_path
    from postlens.streaming import jobs as J
    cli.main(["train", "--corpus", f"{sf0001}/labeled_posts.parquet", "--model", f"{tmp_dir}/model"])
    cli.main(["streams", "--root", f"{tmp_dir}/streams", "--once", "--score-model", f"{tmp_dir}/model", "--starting", "earliest",
              "--topic-path", stream_path(sf0001, "feed_messages")])
    paths = J.TopicJobPaths(f"{tmp_dir}/streams")
    assert_same_rows(J.read_archive(spark, paths.archive), ARCHIVED_MESSAGES_SQL, sf0001)
    assert J.latest_lang_windows(spark, paths.lang_changelog).count() > 0
    scored = J.read_scored(spark, f"{tmp_dir}/streams/tables/posts_sentiment")
    assert scored.count() == J.read_archive(spark, paths.archive).where("content_txt IS NOT NULL").count()
