"""Erase accounts from stored tables when they ask for it."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.plans.common import prepare
from postlens.schemas import POST, POST_SCORE
from postlens.session import run_dir
from postlens.sources.tables import path_exists, read_posts, read_table
from postlens.streaming.sinks import BATCH_ID, read_batches, write_batch


def erase_accounts(spark: SparkSession, usernames: Iterable[str], tables: dict[str, T.StructType], work: str) -> None:
    """Remove all rows of ``usernames`` from ``tables``, which maps paths of batch tables to their schemas.

    A row goes if it has such a username, or if it has none and its id occurs
    with such a username in any of the tables. All others stay as they are.

    Only batches that hold such rows are rewritten. What they keep is first set
    aside under ``work``, a folder for this request alone. A run that stopped
    midway is repeated with the same folder and carries on from there; once it is
    done, the rows set aside are gone and repeating it changes nothing.
    """
    def unfinished(name: str) -> bool:
        return not path_exists(spark, f"{work}/{name}/_SUCCESS")

    def store(df: DataFrame, name: str) -> None:
        df.write.mode("overwrite").parquet(f"{work}/{name}")

    asked = F.col("username").isin(list(usernames))
    stored = {path: read_batches(spark, path, schema, with_batch_id=True) for path, schema in tables.items()}
    if unfinished("ids"):
        store(reduce(DataFrame.union, (rows.where(asked).where("id is not null").select("id") for rows in stored.values()))
              .distinct(), "ids")
    ids = spark.read.schema("id string").parquet(f"{work}/ids")
    for number, (path, rows) in enumerate(stored.items()):
        if not unfinished("applied"):
            break
        unnamed = rows.where("username is null")
        if unfinished(f"batches-{number}"):
            store(rows.where(asked).select(BATCH_ID).union(unnamed.join(ids, "id", "left_semi").select(BATCH_ID)).distinct(),
                  f"batches-{number}")
        # Numbers of batches, not data.
        batches = [row[0] for row in spark.read.schema(f"{BATCH_ID} long").parquet(f"{work}/batches-{number}").collect()]
        if unfinished(f"kept-{number}"):
            kept = rows.where(~asked).unionByName(unnamed.join(ids, "id", "left_anti"))
            store(kept.where(F.col(BATCH_ID).isin(batches)).repartition(BATCH_ID, F.rand(7) * 8), f"kept-{number}")
        kept = spark.read.schema(rows.schema).parquet(f"{work}/kept-{number}")
        for batch in batches:
            write_batch(kept.where(F.col(BATCH_ID) == batch).drop(BATCH_ID), path, batch)
    if unfinished("applied"):
        store(spark.range(0), "applied")
    for number, rows in enumerate(stored.values()):
        store(spark.createDataFrame([], rows.schema), f"kept-{number}")


def account_erasure(spark: SparkSession, data_dir: str, usernames: tuple[str, ...] = ("quaybot@relay.example",),
                    batches: int = 4) -> DataFrame:
    """What stored copies of the archive and the scores hold after the accounts are erased.

    Both are stored in batches, as the streams and the scoring runs write them.
    """
    prepare(spark)
    root = run_dir(spark, "account_erasure")
    tables = {"posts_archive": (read_posts(spark, data_dir), POST),
              "post_scores": (read_table(spark, data_dir, "post_scores", POST_SCORE), POST_SCORE)}
    for name, (rows, _) in tables.items():
        for batch in range(batches):
            write_batch(rows.where(F.pmod(F.xxhash64("created_at"), F.lit(batches)) == batch), f"{root}/{name}", batch)
    erase_accounts(spark, usernames, {f"{root}/{name}": schema for name, (_, schema) in tables.items()}, f"{root}/erasure")
    left = [read_batches(spark, f"{root}/{name}", schema).withColumn("source", F.lit(name))
            for name, (_, schema) in tables.items()]
    return (left[0].unionByName(left[1], allowMissingColumns=True)
            .select("source", *POST.fieldNames(), "prob_pos", "scored_at"))


# ----------------------------------------------------------------------------- SQL

ACCOUNT_ERASURE_SQL = """
WITH both_tables AS (
  SELECT 'posts_archive' AS source, id, created_at, username, user_id, lang, content_txt, content_html, hashtags,
         favourites, reblogs, CAST(NULL AS DOUBLE) AS prob_pos, CAST(NULL AS TIMESTAMPTZ) AS scored_at FROM posts_archive
  UNION ALL
  SELECT 'post_scores', id, created_at, username, NULL, lang, NULL, NULL, NULL, NULL, NULL, prob_pos, scored_at FROM post_scores)
SELECT * FROM both_tables
WHERE coalesce(username <> 'quaybot@relay.example',
               id IS NULL OR id NOT IN (SELECT id FROM both_tables WHERE username = 'quaybot@relay.example' AND id IS NOT NULL))
"""
