"""Sentiment features, training and scoring against plain-Python statements."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from pyspark.ml.feature import StopWordsRemover
from postlens.plans import sentiment as P
from tests.conftest import assert_same_rows

NON_SPACE = r"[^ \t\n\x0b\x0c\r]"


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Signed 32-bit x86 MurmurHash3."""
    c1, c2, mask = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF

    def mix(k):
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        return (k * c2) & mask

    h = seed
    blocks = len(data) // 4
    for i in range(blocks):
        h ^= mix(int.from_bytes(data[4 * i:4 * i + 4], "little"))
        h = ((h << 13) | (h >> 19)) & mask
        h = (h * 5 + 0xE6546B64) & mask
    tail = data[4 * blocks:]
    if tail:
        h ^= mix(int.from_bytes(tail, "little"))
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    h ^= h >> 16
    return h - (1 << 32) if h >= (1 << 31) else h


def py_clean(text):
    text = re.sub("http" + NON_SPACE + "+", " ", text)
    text = re.sub("[@#]" + NON_SPACE + "+", " ", text)
    return text.lower()


def py_tokens(clean):
    return [t for t in re.split(r"[^a-z0-9_]+", clean.lower()) if t]


@pytest.fixture(scope="module")
def stop_words():
    return set(StopWordsRemover.loadDefaultStopWords("english"))


@pytest.fixture(scope="module")
def corpus_rows(spark, odd):
    return P.binarize_labels(spark, odd).collect()


def py_filtered(text, stop_words):
    return [t for t in py_tokens(py_clean(text)) if t.lower() not in stop_words]


def test_binarize_and_clean_match_sql(spark, odd):
    assert_same_rows(P.binarize_labels(spark, odd), P.BINARIZE_LABELS_SQL, odd)
    assert_same_rows(P.clean_text(spark, odd), P.CLEAN_TEXT_SQL, odd)


def test_tokens_and_stop_words_match_python(spark, odd, corpus_rows, stop_words):
    assert len(stop_words) == 181 and {"not", "no", "nor"} <= stop_words
    got = Counter((r.label, tuple(r.tokens), tuple(r.filtered))
                  for r in P.remove_stopwords(spark, odd).collect())
    want = Counter()
    for r in corpus_rows:
        tokens = py_tokens(py_clean(r.text))
        want[(r.label, tuple(tokens), tuple(t for t in tokens if t not in stop_words))] += 1
    assert got == want


def test_split_and_sample_properties(spark, sf001):
    n = P.binarize_labels(spark, sf001).count()
    split = P.train_test_split(spark, sf001).collect()
    assert len(split) == n
    n_test = sum(r.split == "test" for r in split)
    assert abs(n_test - 0.2 * n) <= 3 * math.sqrt(0.16 * n)
    assert Counter((r.label, r.text) for r in split) == Counter(
        (r.label, r.text) for r in P.binarize_labels(spark, sf001).collect())
    sample = P.sample_corpus(spark, sf001).collect()
    assert abs(len(sample) - 0.1 * n) <= 3 * math.sqrt(n * 0.1 * 0.9)
    assert P.sample_corpus(spark, sf001).collect() == sample
    assert not Counter((r.label, r.text) for r in sample) - Counter(
        (r.label, r.text) for r in P.binarize_labels(spark, sf001).collect())


def test_train_job_and_roundtrip(spark, sf001):
    row = P.sentiment_train_job(spark, sf001).first()
    n = P.binarize_labels(spark, sf001).count()
    assert row.n_train + row.n_test == n
    assert abs(row.n_test - 0.2 * n) <= 3 * math.sqrt(0.16 * n)
    for metric in (row.auc, row.accuracy, row.f1):
        assert 0.0 <= metric <= 1.0
    rows = P.model_roundtrip(spark, sf001).collect()
    assert rows
    for r in rows:
        assert 0.0 <= r.prob_before <= 1.0
        assert r.prob_after == pytest.approx(r.prob_before, rel=1e-12)


def test_score_job_and_daily_view(spark, sf001):
    scored = P.sentiment_score_job(spark, sf001)
    n_text = spark.read.parquet(f"{sf001}/posts_archive.parquet").where("content_txt IS NOT NULL").count()
    rows = scored.collect()
    assert len(rows) == n_text
    by_text = {}
    for r in rows:
        assert 0.0 <= r.prob_pos <= 1.0
        assert r.label_bin == (1 if r.prob_pos > 0.5 else 0)
        want = "positive" if r.prob_pos >= 0.55 else "negative" if r.prob_pos <= 0.45 else "neutral"
        assert r.label_str == want
        assert by_text.setdefault(r.text, r.prob_pos) == r.prob_pos
    daily = P.sentiment_daily_from_model(spark, sf001).collect()
    assert sum(r.n_posts for r in daily) == n_text
    assert all(r.n_pos + r.n_neg + r.n_neu == r.n_posts for r in daily)
    days = [r.day for r in daily]
    assert None not in days[:-1]
    assert [d for d in days if d is not None] == sorted(d for d in days if d is not None)
    assert spark.table(P.DAILY_VIEW).count() == len(daily)


def test_sampled_training(spark, sf001):
    row = P.sampled_training(spark, sf001).first()
    n = P.binarize_labels(spark, sf001).count()
    assert abs(row.n_sample - 0.1 * n) <= 3 * math.sqrt(0.09 * n)
    assert row.n_train + row.n_test == row.n_sample


def test_scoring_twice_overwrites(spark, sf001, tmp_dir):
    model = P.trained_model(spark, sf001)
    posts = spark.read.parquet(f"{sf001}/posts_archive.parquet")
    P.score_and_store(spark, model, posts, f"{tmp_dir}/scored")
    again = P.score_and_store(spark, model, posts, f"{tmp_dir}/scored")
    assert again.count() == posts.where("content_txt IS NOT NULL").count()


@pytest.mark.parametrize("job,sql", [("sentiment_by_hashtag", "SENTIMENT_BY_HASHTAG_SQL"), ("chart_export_job", "CHART_EXPORT_SQL"),
                                     ("score_run_changes", "SCORE_RUN_CHANGES_SQL")])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_reports_on_stored_scores_match_sql(spark, request, tables, job, sql):
    folder = request.getfixturevalue(tables)
    assert_same_rows(getattr(P, job)(spark, folder), getattr(P, sql), folder)


def test_tuning_without_words_tells_nothing_apart(spark):
    corpus = spark.createDataFrame([(float(i % 2), "the " * i) for i in range(1, 60)], "label double, text string")
    assert P.cross_validate(corpus, (0.1,)) == {0.1: 0.5}


def test_tuning_without_two_labels_has_no_area(spark, tmp_dir):
    corpus = spark.createDataFrame([(1.0, f"text {i}") for i in range(9)], "label double, text string")
    assert P.cross_validate(corpus, (0.1, 0.2)) == {0.1: None, 0.2: None}
    assert [row.chosen for row in P.tune_and_save(corpus.limit(0), f"{tmp_dir}/m", (0.1, 0.2)).collect()] == [False, True]
