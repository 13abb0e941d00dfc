"""Clusters and hard negatives equal plain searches over all pairs."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from postlens.llm import clusters, hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, note string"


def odd_vectors(width: int = 64, count: int = 400) -> list[tuple]:
    """Made-up vectors around a few centres, with copies, ties and rows that take no part."""
    random = np.random.default_rng(5)
    centres = random.normal(size=(6, width)) / 4
    vectors = (centres[random.integers(0, 6, count)] + random.normal(size=(count, width)) / 12).astype(np.float32)
    vectors[50:90] = vectors[50]
    vectors[90] = 0
    rows = [(i * 5, int(random.integers(0, 3)), vector.tolist(), "x") for i, vector in enumerate(vectors)]
    rows += [(7, 1, None, "x"), (8, None, vectors[0].tolist(), "x"), (9, 1, [float("nan")] * width, "x"),
             (11, 1, [None] + [0.5] * (width - 1), "x"), (12, 1, [float("inf")] * width, None), (13, 1, [], "x"),
             (14, 1, [0.25] * 3, "x")]
    return rows


def whole(rows, width=64):
    return [row for row in rows if row[2] is not None and len(row[2]) == width and all(x is not None and np.isfinite(x) for x in row[2])]


def test_clusters_equal_a_plain_search(spark):
    rows = odd_vectors()
    found, centroids = clusters.cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5))
    kept = whole(rows)
    ids = [row[0] for row in kept]
    steps = np.floor(np.array([row[2] for row in kept]) * 64).astype(np.int64)
    first = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"1:{ids[i]}".encode()).hexdigest())
    want = steps[first[:16]]
    for number in range(4):
        distances = ((steps[:, None] - want) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        if number < 3:
            want = np.array([steps[nearest == k].sum(axis=0) // (nearest == k).sum() if (nearest == k).any() else want[k]
                             for k in range(16)])
    assert (centroids == want).all()
    assert sorted(map(tuple, found.collect())) == sorted(zip(ids, nearest.tolist(), distances.min(axis=1).tolist()))


def test_search_finds_the_smaller_number_among_equals():
    random = np.random.default_rng(3)
    centroids = random.integers(-3, 3, (40, 4))
    rows = random.integers(-4, 4, (3000, 4))
    cluster, distance = clusters.nearest_centroids(rows, centroids)
    distances = ((rows[:, None] - centroids) ** 2).sum(axis=2)
    assert (cluster == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


def test_few_or_no_vectors_make_few_or_no_clusters(spark):
    rows = odd_vectors()
    for count in (0, 3):
        some = spark.createDataFrame(whole(rows)[:count] + [(7, 1, None, "x")], SCHEMA)
        found, centroids = clusters.cluster_vectors(some)
        assert found.count() == len(centroids) == count


def plain_negatives(rows):
    first = {}
    for vec_id, label, vector, _ in rows:
        if label is not None and vector and all(x is not None and np.isfinite(x) for x in vector):
            steps = [int(np.floor(float(x) * 256)) for x in vector]
            first[vec_id] = min(first.get(vec_id, (label, steps)), (label, steps))
    for anchor in (i for i in first if i % 100 == 0):
        label, vector = first[anchor]
        ranked = sorted((-sum(a * b for a, b in zip(vector, other)), i) for i, (_, other) in first.items()
                        if i != anchor and len(other) == len(vector))
        for top, positive in [x for x in ranked if first[x[1]][0] == label][:5]:
            near = [x for x in ranked if first[x[1]][0] != label and 80 * -top <= 100 * -x[0] <= 100 * -top]
            yield from ((anchor, positive, rank, i, -top, -score) for rank, (score, i) in enumerate(near[:5], 1))


@pytest.mark.parametrize("block,crowd", [(10_000, 20_000), (60, 4)])
def test_hard_negatives_equal_a_plain_search(spark, monkeypatch, block, crowd):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", crowd)
    rows = odd_vectors()
    rows += rows[:30] + [(100, 2, rows[3][2], "again"), (200, 0, [0.5, 0.25, 0.5], "short"), (300, 1, [0.5, 0.5, 0.5], "short")]
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(7), F.col("vec_id") % 100 == 0)
    want = sorted(plain_negatives(rows))
    assert len(want) > 100 and sorted(map(tuple, found.collect())) == want


def test_hard_negatives_of_an_empty_table(spark):
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
