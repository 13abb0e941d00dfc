"""Approximate nearest neighbours by inner product: a forest of random-projection trees.

Trees are laid out on a bounded sample; every vector is then put into its leaf
in each tree. A query walks all trees through one priority queue, nearest side
of any split first, until it has seen LEAVES leaves and enough vectors, and its
neighbours are the best exact products among them. For products to follow distance, every
vector gets one more component that fills its length up to the longest one's.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from postlens.sources.tables import read_table

TREES = 12
# At most about this many vectors are used to lay out the trees.
SAMPLE = 20_000
# Trees of up to 2**DEPTH leaves. A query sees LEAVES of all trees' leaves. That
# suits vectors without clusters, where near and far differ little: it covers
# over half of all vectors and finds 90 to 98 % of the true neighbours at any
# size. Clustered vectors need far fewer leaves of deeper trees.
DEPTH = 6
LEAVES = 80
NEIGHBOURS = 20
# A leaf is searched in parts of up to about so many vectors and so many queries, whatever it holds and whoever asks.
PART_ROWS, PART_QUERIES = 2_000, 20_000


def usable(vector: str) -> Column:
    """Filled, finite and not all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def lifted(rows: np.ndarray, longest: float) -> np.ndarray:
    """``rows`` with the component that makes all of them ``longest`` long."""
    rest = np.sqrt(np.maximum(longest ** 2 - (rows ** 2).sum(axis=1), 0))
    return np.hstack([rows, rest[:, None]])


def grow_forest(sample: np.ndarray, depth: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Directions and cuts of TREES complete binary trees, nodes in level order.

    Each node's direction joins two of its sample's vectors, and it cuts at the middle one.
    """
    random = np.random.default_rng(seed)
    nodes = 2 ** depth - 1
    directions, cuts = np.zeros((TREES, nodes, sample.shape[1])), np.zeros((TREES, nodes))
    for tree in range(TREES):
        members = {0: np.arange(len(sample))}
        for node in range(nodes):
            own = members.pop(node)
            ends = sample[random.choice(own, 2)] if len(own) else random.normal(size=(2, sample.shape[1]))
            direction = ends[0] - ends[1]
            if not direction.any():
                direction = random.normal(size=sample.shape[1])
            directions[tree, node] = direction / np.sqrt((direction ** 2).sum())
            along = sample[own] @ directions[tree, node]
            cuts[tree, node] = np.median(along) if len(own) else 0
            members[2 * node + 1], members[2 * node + 2] = own[along <= cuts[tree, node]], own[along > cuts[tree, node]]
    return directions, cuts


def leaves_of(rows: np.ndarray, directions: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Each row's leaf in one tree."""
    node = np.zeros(len(rows), np.int64)
    while len(rows) and node[0] < len(cuts):
        node = 2 * node + 1 + ((rows * directions[node]).sum(axis=1) > cuts[node])
    return node


def search_forest(margins: np.ndarray, leaves: int, sizes: dict[tuple[int, int], int]) -> list[tuple[int, int]]:
    """The first ``leaves`` leaves (tree, node) of one query by the shared queue; ``margins`` by tree and node.

    More follow until one tree's leaves, which share no vector, hold NEIGHBOURS
    besides the query by ``sizes``, or none is left.
    """
    nodes = margins.shape[1]
    sides = margins.tolist()
    queue = [(-np.inf, tree, 0) for tree in range(len(sides))]
    found: list[tuple[int, int]] = []
    seen = [0] * len(sides)
    while queue and (len(found) < leaves or max(seen) <= NEIGHBOURS):
        near, tree, node = heapq.heappop(queue)
        if node >= nodes:
            found.append((tree, node))
            seen[tree] += sizes.get((tree, node), 0)
            continue
        margin = sides[tree][node]
        heapq.heappush(queue, (max(near, margin), tree, 2 * node + 1))
        heapq.heappush(queue, (max(near, -margin), tree, 2 * node + 2))
    return found


def best_in_part(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
    """The best NEIGHBOURS of one leaf part's vectors for each query that reached the leaf."""
    ids, found = rows["vec_id"].to_numpy(), []
    if len(ids):
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], matrix(rows["embedding"])[order]
        for at in range(0, len(queries), 256):
            some = queries.iloc[at:at + 256]
            asking = some["query_id"].to_numpy()[:, None]
            # Sums in one fixed order: equal vectors get exactly equal scores.
            scores = np.einsum("qd,rd->qr", matrix(some["embedding"]), vectors)
            scores[asking == ids] = -np.inf
            best = np.argsort(-scores, axis=1, kind="stable")[:, :NEIGHBOURS]
            found.append(pd.DataFrame({"query_id": np.repeat(asking, best.shape[1]), "vec_id": ids[best].ravel(),
                                       "score": np.take_along_axis(scores, best, axis=1).ravel()}))
    found = pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    return found[found["vec_id"] != found["query_id"]]


def nearest_neighbours(vectors: DataFrame, queries: Column) -> DataFrame:
    """``query_id, rank, vec_id, score``: the nearest vectors of the rows where ``queries`` holds.

    ``vectors`` has ``vec_id, embedding``. Nearness is the inner product in double
    precision, ties go to the smaller id, and a query is no neighbour of itself.
    Vectors that are null, zero or hold a null or non-finite component take no
    part, nor do those shorter than the longest. Repeated rows count once.
    """
    vectors = vectors.select("vec_id", "embedding").where(usable("embedding"))
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    total, longest, width = vectors.agg(F.count("*"), F.max(length), F.max(F.size("embedding"))).first()
    schema = "query_id long, rank int, vec_id long, score double"
    if not total:
        return vectors.sparkSession.createDataFrame([], schema)
    vectors = vectors.where(F.size("embedding") == width)
    place = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000))
    sample = lifted(matrix(vectors.where(place <= 1_000_000 * SAMPLE // total).toPandas()["embedding"]), longest)
    depth = min(DEPTH, int(np.log2(total)))
    forest = vectors.sparkSession.sparkContext.broadcast(grow_forest(sample, depth))

    def place_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = lifted(matrix(batch["embedding"]), longest) if len(batch) else np.zeros((0, width + 1))
            for tree, (directions, cuts) in enumerate(zip(*forest.value)):
                yield batch.assign(tree=tree, leaf=leaves_of(rows, directions, cuts))

    def place_queries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        directions, cuts = forest.value
        for batch in batches:
            for at in range(0, len(batch), 256):
                some = batch.iloc[at:at + 256]
                rows = np.hstack([matrix(some["embedding"]), np.zeros((len(some), 1))])
                margins = np.einsum("tnd,qd->qtn", directions, rows, optimize=True) - cuts
                for vec_id, vector, own in zip(some["vec_id"], some["embedding"], margins):
                    found = np.array(search_forest(own, LEAVES, sizes)).reshape(-1, 2)
                    yield pd.DataFrame({"query_id": vec_id, "embedding": [vector] * len(found),
                                        "tree": found[:, 0], "leaf": found[:, 1]})

    placed = vectors.mapInPandas(place_rows, "vec_id long, embedding array<float>, tree int, leaf int")
    # One row per leaf; there are at most TREES * 2**DEPTH leaves.
    filled = placed.groupBy("tree", "leaf").agg(F.count("*").alias("n"), F.count_distinct("vec_id").alias("ids")).collect()
    sizes = {(row.tree, row.leaf): row.ids for row in filled}
    asked = vectors.where(queries).mapInPandas(place_queries, "query_id long, embedding array<float>, tree int, leaf int")
    parts = F.broadcast(vectors.sparkSession.createDataFrame(
        [(row.tree, row.leaf, -(-row.n // PART_ROWS)) for row in filled], "tree int, leaf int, parts int"))
    # No leaf is asked more than once by any query.
    crowds = -(-vectors.where(queries).count() // PART_QUERIES)
    placed = (placed.join(parts, ["tree", "leaf"]).withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts")).drop("parts")
              .withColumn("crowd", every(F.lit(crowds))))
    asked = (asked.join(parts, ["tree", "leaf"]).withColumn("part", every(F.col("parts"))).drop("parts")
             .withColumn("crowd", F.pmod(F.xxhash64("query_id"), F.lit(max(crowds, 1)))))
    keys = ["tree", "leaf", "part", "crowd"]
    found = (asked.groupBy(*keys).cogroup(placed.groupBy(*keys))
             .applyInPandas(best_in_part, "query_id long, vec_id long, score double"))
    # A vector found in several trees has the same rank each time.
    rank = F.dense_rank().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= NEIGHBOURS)
            .select("query_id", "rank", "vec_id", "score").distinct())


def every(count: Column) -> Column:
    """A row for each number below ``count``; none if it is zero."""
    return F.explode(F.filter(F.sequence(F.lit(0).cast("long"), count.cast("long")), lambda number: number < count))


def neighbours_of_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one (ids divisible by 20), searched among all."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
