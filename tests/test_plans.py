"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io

from postlens.operators import ingest as I
from postlens.operators import reports as R
from postlens.plans import ingest as PI
from postlens.sources.statuses import read_statuses
from postlens.sources.tables import read_posts


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_reports_aggregate_partially_and_prune_columns(spark, sf001):
    posts = read_posts(spark, sf001)
    users = plan(R.active_users(posts))
    assert "partial_count" in users and "partial_avg" in users
    assert users.index("partial_count") > users.index("Exchange")  # listed after the exchange: below it
    assert "ReadSchema: struct<username:string,content_txt:string>" in users
    tags = plan(R.hashtags_by_hour(posts))
    assert "ReadSchema: struct<created_at:timestamp,hashtags:array<string>>" in tags
    assert "PushedFilters: [IsNotNull(hashtags)]" in tags
    for text in (users, tags, plan(R.lang_share_per_day(posts)), plan(R.top_hashtags(posts))):
        assert "BroadcastExchange" not in text and "CartesianProduct" not in text
        assert "BroadcastNestedLoopJoin" not in text
    assert "TakeOrderedAndProject" in plan(R.top_hashtags(posts))


def test_html_is_converted_once_per_row(spark, sf001):
    statuses = read_statuses(spark, f"{sf001}/statuses.parquet")
    accepted, _ = I.feed_ingest(statuses)
    text = plan(accepted)
    assert text.count("ArrowEvalPython") == 2  # once in the tree, once in the node details
    assert plan(PI.language_filter(spark, sf001)).count("ArrowEvalPython") == 0
