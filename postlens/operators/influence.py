"""Influence of accounts in the network of who mentions whom (PageRank).

Ranks are stored after every step, so that no plan grows with the number of
steps and a lost executor costs only its running tasks.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A mention links to a profile: its host, then its name.
PROFILE_LINK = r'href="https://([^/@"]+/@[^/@"]+)"'


def mention_links(posts: DataFrame, home: str = "relay.example") -> DataFrame:
    """``a, b`` once for every two accounts of which ``a`` mentions ``b`` in any post.

    A username without a host belongs to ``home``. Mentions of oneself do not count.
    """
    author = F.when(F.col("username").contains("@"), F.col("username")).otherwise(F.concat("username", F.lit(f"@{home}")))
    link = F.explode(F.array_distinct(F.regexp_extract_all("content_html", F.lit(PROFILE_LINK), F.lit(1))))
    return (posts.where("username is not null").select(author.alias("a"), link.alias("link"))
            .select("a", F.concat(F.substring_index("link", "/@", -1), F.lit("@"), F.substring_index("link", "/@", 1)).alias("b"))
            .where("a != b").distinct())


def account_influence(links: DataFrame, path: str, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """``account, mentioned_by, influence`` of every account in ``links`` (distinct pairs ``a, b``).

    An account passes its influence on to those that it mentions in equal parts;
    one that mentions nobody passes it to all. Influence sums to 1. Steps end when
    no value changes by more than ``tolerance`` of itself, which leaves an error
    of at most about six times that. Tables of the run go to ``path``, a new folder.
    """
    spark = links.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.schema(df.schema).parquet(f"{path}/{name}")

    links = stored(links, "links")
    ends = (links.select(F.col("a").alias("account"), F.lit(1).alias("out"), F.lit(0).alias("in"))
            .union(links.select("b", F.lit(0), F.lit(1))))
    accounts = stored(ends.groupBy("account").agg(F.sum("out").alias("mentions"), F.sum("in").alias("mentioned_by")), "accounts")
    total = accounts.count()
    ranks = accounts.withColumn("influence", F.lit(1 / max(total, 1)))
    silent = F.sum(F.when(F.col("mentions") == 0, F.col("influence")))
    spare = ranks.agg(silent).first()[0]
    for step in count(1) if total else ():
        received = (links.join(ranks.where("mentions > 0").select("account", (F.col("influence") / F.col("mentions")).alias("part")),
                               F.col("a") == F.col("account"))
                    .groupBy(F.col("b").alias("account")).agg(F.sum("part").alias("received")))
        new = (1 - damping) / total + damping * ((spare or 0) / total + F.coalesce("received", F.lit(0.0)))
        ranks = stored(ranks.withColumnRenamed("influence", "before").join(received, "account", "left")
                       .select("account", "mentions", "mentioned_by", "before", new.alias("influence")), f"ranks-{step}")
        spare, change = ranks.agg(silent, F.max(F.abs(F.col("influence") - F.col("before")) / F.col("influence"))).first()
        ranks = ranks.drop("before")
        if change <= tolerance:
            break
    return ranks.select("account", "mentioned_by", "influence")
