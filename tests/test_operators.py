"""Edge cases of the report, labelling and evaluation operators on small built rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from postlens.operators import evaluation as E
from postlens.operators import reports as R
from postlens.schemas import POST

T0 = dt.datetime(2026, 2, 2, 0, 0, 0)


def posts(spark, rows):
    """Archive rows from (username, created_at, content_txt, hashtags, lang) tuples."""
    full = [(str(i), ts, user, "1", lang, text, "", tags, 1, 0)
            for i, (user, ts, text, tags, lang) in enumerate(rows)]
    return spark.createDataFrame(full, POST)


def test_length_counts_code_points(spark):
    df = posts(spark, [("a", T0, "a😀é", [], "en"), ("b", None, None, None, "en"),
                       ("c", T0, "👩‍💻", [], "en")])
    got = {r.id: (r.post_len, r.day, r.hour) for r in R.with_time_and_length(df).collect()}
    assert got["0"] == (3, dt.date(2026, 2, 2), T0)
    assert got["1"] == (0, None, None)
    assert got["2"][0] == 3


def test_explode_keeps_repeats_and_drops_blanks(spark):
    df = posts(spark, [("a", T0, "x", ["AI", "ai", "", None], "en"), ("b", T0, "x", [], "en"),
                       ("c", T0, "x", None, "en")])
    assert [r.hashtag for r in R.explode_hashtags(df).collect()] == ["ai", "ai"]


def test_active_users_threshold_and_null_group(spark):
    rows = [("four", T0, "x", [], "en")] * 4 + [("five", T0, "xy", [], "en")] * 5 + [(None, T0, None, [], "en")] * 5
    got = {r.username: (r.posts_count, r.avg_len) for r in R.active_users(posts(spark, rows)).collect()}
    assert got == {"five": (5, 2.0), None: (5, 0.0)}


def test_top_hashtag_ties_go_to_first_tag(spark):
    df = posts(spark, [("a", T0, "x", ["zeta", "Alpha"], "en"), ("b", None, "x", ["beta"], "en")])
    assert [tuple(r) for r in R.top_hashtag(df).collect()] == [("alpha", 1)]
    top = R.top_hashtags(df, n=2)
    assert [r.hashtag for r in top.collect()] == ["alpha", "beta"]
    assert [r.hashtag for r in R.top_hashtags(df, n=3, ascending=True).collect()] == ["zeta", "beta", "alpha"]
    assert R.top_hashtag(posts(spark, [("a", T0, "x", [], "en")])).count() == 0


def test_daily_reports_and_laws(spark):
    rows = [("a", T0, "abc", [], "en"), ("a", T0, None, [], "EN"), ("a", T0 + dt.timedelta(days=1), "", [], ""),
            ("a", None, "zz", [], "und")]
    df = posts(spark, rows)
    per_day = {r.day: r.posts_count for r in R.posts_per_day(df).collect()}
    assert per_day == {dt.date(2026, 2, 2): 2, dt.date(2026, 2, 3): 1, None: 1}
    lengths = {r.day: r.avg_len for r in R.avg_length_per_day(df).collect()}
    assert lengths[dt.date(2026, 2, 2)] == 1.5
    shares = R.lang_share_per_day(df).collect()
    assert len(shares) == 4
    for day in per_day:
        assert math.isclose(sum(r.share for r in shares if r.day == day), 1.0)


def brute_auc(pairs):
    pos = [s for label, s in pairs if label == 1]
    neg = [s for label, s in pairs if label == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def brute_f1(pairs):
    total = len(pairs)
    out = 0.0
    for c in (0, 1):
        tp = sum(1 for y, p in pairs if y == c and p == c)
        predicted = sum(1 for _, p in pairs if p == c)
        actual = sum(1 for y, _ in pairs if y == c)
        if not actual:
            continue
        precision = tp / predicted if predicted else 0.0
        recall = tp / actual
        f1 = 2 * precision * recall / (precision + recall) if precision + recall else 0.0
        out += f1 * actual / total
    return out


def test_evaluation_matches_brute_force(spark):
    import random
    rng = random.Random(7)
    rows = [(float(rng.random() < 0.4), round(rng.random(), 2)) for _ in range(400)]
    df = spark.createDataFrame(rows, "label double, score double").withColumn(
        "prediction", F.when(F.col("score") > 0.5, 1.0).otherwise(0.0))
    assert E.evaluate_auc(df, score_col="score") == pytest.approx(
        brute_auc([(int(y), s) for y, s in rows]), abs=1e-12)
    preds = [(int(y), 1 if s > 0.5 else 0) for y, s in rows]
    assert E.evaluate_accuracy(df).first().accuracy == pytest.approx(
        sum(y == p for y, p in preds) / len(preds))
    assert E.evaluate_f1(df).first().f1 == pytest.approx(brute_f1(preds))
    binned = E.evaluate_auc(df, score_col="score", num_bins=10)
    assert 0.0 <= binned <= 1.0
    one_class = df.where("label = 1.0")
    assert E.evaluate_auc(one_class, score_col="score") is None


def test_auc_leaves_out_rows_without_score(spark):
    rows = [(1.0, 0.9), (0.0, 0.1), (1.0, None), (None, 0.5), (0.0, 0.95)]
    df = spark.createDataFrame(rows, "label double, score double")
    assert E.evaluate_auc(df, score_col="score") == pytest.approx(0.5)
    assert E.evaluate_auc(df, score_col="score", num_bins=1000) == pytest.approx(0.5)


def test_sizing_conf_scales_with_input():
    from postlens.session import sizing_conf
    small = sizing_conf(10 << 20, cores=8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    big = sizing_conf(100 << 40, cores=8000)
    assert int(big["spark.sql.shuffle.partitions"]) == (100 << 40) // (256 << 20)


def test_rates_from_counts_match_dataframe_metrics(spark):
    rows = [(1.0, 1.0)] * 7 + [(1.0, 0.0)] * 3 + [(0.0, 1.0)] * 2 + [(0.0, 0.0)] * 8
    df = spark.createDataFrame(rows, "label double, prediction double")
    c = E.confusion_counts(df).first()
    rates = E.rates_from_counts(c.tp, c.fp, c.tn, c.fn)
    assert rates["accuracy"] == pytest.approx(E.evaluate_accuracy(df).first().accuracy)
    assert rates["f1"] == pytest.approx(E.evaluate_f1(df).first().f1)
    assert rates["f1"] == pytest.approx(brute_f1([(int(y), int(p)) for y, p in rows]))


def test_executor_functions_unpickle_without_the_package(tmp_dir):
    import os
    import subprocess
    import sys

    from pyspark import cloudpickle

    from postlens.functions import executor

    blob = f"{tmp_dir}/udfs.pickle"
    with open(blob, "wb") as fh:
        cloudpickle.dump(executor._unescape_series, fh)
    script = (
        "import pickle, sys, pandas as pd\n"
        "assert not any('postlens' in name for name in sys.modules)\n"
        f"unescape = pickle.load(open({blob!r}, 'rb'))\n"
        "assert list(unescape(pd.Series(['R&amp;D', None]))) == ['R&D', None]\n"
        "assert 'postlens' not in ' '.join(sys.modules)\n"
    )
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    subprocess.run([sys.executable, "-c", script], cwd=tmp_dir, env=env, check=True, timeout=120)
