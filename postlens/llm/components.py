"""Connected components of a graph of document links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.storage import Workspace


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """``id, component`` (the smallest id reachable) for every linked id but the smallest ones.

    ``links`` has ``a, b`` with a < b. Each round first hangs all larger neighbours
    of a node on its smallest neighbour, then joins the smaller ones among
    themselves; chains halve in length, and when nothing changes every node
    hangs on its component's smallest. A node's smallest neighbour is stored
    before it is joined back, so that a node with very many links is split over
    tasks instead of meeting in one.
    """
    def state(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    links = work.save(links.select("a", "b"))
    before = state(links)
    while before[0]:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = work.save(both.groupBy("a").agg(F.least("a", F.min("b")).alias("root")))
        larger = work.save(both.where("b > a").join(least, "a").select(F.col("root").alias("a"), "b").distinct())
        least = work.save(larger.groupBy("b").agg(F.min("a").alias("root")))
        links = work.save(larger.join(least, "b").where("a != root").select(F.col("root").alias("a"), F.col("a").alias("b"))
                          .union(least.select(F.col("root").alias("a"), "b")).distinct())
        after = state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("b").alias("id"), F.col("a").alias("component"))
