"""Cluster vectors around centroids, in whole numbers throughout.

The nearest centroid is found by equal-average equal-variance search: centroids
are sorted by the mean of their components, and each vector scans outward from
its own mean. What two vectors' means and deviations differ by bounds their
distance from below, so most centroids are rejected without a look at their
components; the rest are compared by exact integer distances.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.storage import Workspace
from postlens.sources.tables import read_table

CLUSTERS = 16
ROUNDS = 3
WIDTH = 64
# Components count in steps of 1 / SCALE.
SCALE = 64


def whole_vector(vector: str, width: int) -> Column:
    """Exactly ``width`` components, all filled and finite."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    return F.coalesce((F.size(vector) == width) & finite, F.lit(False))


def in_steps(column: pa.Array, width: int, scale: int) -> np.ndarray:
    """The vectors of a column as rows of whole steps, rounded down."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(values * scale).astype(np.int64).reshape(-1, width)


def sums_and_deviations(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's component sum over the root of its width, and the length of what is left without its mean."""
    sums = rows.sum(axis=1) / np.sqrt(rows.shape[1])
    return sums, np.sqrt(np.maximum((rows.astype(np.float64) ** 2).sum(axis=1) - sums ** 2, 0))


def nearest_centroids(rows: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each row's nearest centroid and its squared distance; ties go to the smaller number."""
    sums, deviations = sums_and_deviations(rows)
    order = np.argsort(centroids.sum(axis=1), kind="stable")
    of_sum, of_deviation = sums_and_deviations(centroids[order])
    # Both ends of the scan lie infinitely far away.
    places = np.concatenate([[-np.inf], of_sum, [np.inf]])
    right = np.searchsorted(of_sum, sums)
    left = right - 1
    best = np.full(len(rows), np.iinfo(np.int64).max)
    winner = np.full(len(rows), len(centroids))
    searching = np.arange(len(rows))
    while len(searching):
        below = sums[searching] - places[left[searching] + 1]
        above = places[right[searching] + 1] - sums[searching]
        leftward = below <= above
        gap = np.where(leftward, below, above)
        # Bounds are floating point: a little room keeps a centroid that ties.
        room = best[searching] * (1 + 1e-9) + 1e-6
        going = (gap ** 2 <= room) & np.isfinite(gap)
        searching, leftward, gap, room = searching[going], leftward[going], gap[going], room[going]
        at = np.where(leftward, left[searching], right[searching])
        left[searching] -= leftward
        right[searching] += ~leftward
        close = gap ** 2 + (deviations[searching] - of_deviation[at]) ** 2 <= room
        some, number = searching[close], order[at[close]]
        distance = ((rows[some] - centroids[number]) ** 2).sum(axis=1)
        nearer = (distance < best[some]) | ((distance == best[some]) & (number < winner[some]))
        best[some[nearer]], winner[some[nearer]] = distance[nearer], number[nearer]
    return winner, best


def first_centroids(vectors: DataFrame, clusters: int, scale: int) -> np.ndarray:
    """The vectors whose ids hash lowest, in that order."""
    chosen = (vectors.select(F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256).alias("place"), "embedding")
              .orderBy("place", "embedding").limit(clusters).collect())
    return np.floor(np.array([row["embedding"] for row in chosen], np.float64) * scale).astype(np.int64)


def mean_centroids(vectors: DataFrame, centroids: np.ndarray, scale: int) -> np.ndarray:
    """Each centroid moved to the mean of the vectors nearest to it, rounded down; one without vectors stays.

    Every task adds up its own vectors first, so the shuffle carries sums only.
    """
    width = centroids.shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(centroids), width + 1), np.int64)
        for batch in batches:
            rows = in_steps(batch.column(0), width, scale)
            np.add.at(totals, nearest_centroids(rows, centroids)[0], np.hstack([rows, np.ones((len(rows), 1), np.int64)]))
        cluster, component = np.indices(totals.shape)
        yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (cluster, component, totals)],
                                         names=["cluster", "component", "total"])

    sums = (vectors.select("embedding").mapInArrow(add_up, "cluster long, component long, total long")
            .groupBy("cluster", "component").agg(F.sum("total").alias("total")).toPandas())
    totals = np.zeros((len(centroids), width + 1), np.int64)
    totals[sums["cluster"], sums["component"]] = sums["total"]
    counts = totals[:, -1:]
    return np.where(counts > 0, totals[:, :-1] // np.maximum(counts, 1), centroids)


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, width: int = WIDTH,
                    scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, cluster, distance`` of every whole vector of ``vec_id, embedding``, and the final centroids.

    Vectors that are null, of another width, or hold a null or non-finite
    component take no part. Repeated rows each count. With fewer vectors than
    ``clusters`` each is a centroid of its own; without any, there is no row and
    no centroid. Squared distances must fit into 64 bits, so components may
    reach some 2**28 steps. Other columns are left out.
    """
    vectors = vectors.select("vec_id", "embedding").where(whole_vector("embedding", width))
    centroids = first_centroids(vectors, clusters, scale).reshape(-1, width)
    schema = "vec_id long, cluster int, distance long"
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], schema), centroids
    for _ in range(rounds):
        centroids = mean_centroids(vectors, centroids, scale)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest_centroids(in_steps(batch.column(1), width, scale), centroids)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                             names=["vec_id", "cluster", "distance"])

    return vectors.mapInArrow(assign, schema), centroids


def cluster_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's cluster and distance, with the sums of distances and a digest of the cluster's centroid."""
    assigned, centroids = cluster_vectors(read_table(spark, data_dir, "embeddings"))
    assigned = Workspace(spark, "clusters").save(assigned)
    # One row per cluster.
    spread = {row["cluster"]: row["spread"] for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("spread")).collect()}
    digests = [hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest() for centroid in centroids]
    about = spark.createDataFrame([(cluster, total, sum(spread.values()), digests[cluster]) for cluster, total in spread.items()],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (assigned.join(F.broadcast(about), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
