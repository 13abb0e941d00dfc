"""Relational database tables over JDBC.

Connection details are always arguments; nothing has a default user or password.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc(spark: SparkSession, url: str, table: str, user: str, password: str,
              driver: str | None = None, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int | None = None, fetch_size: int = 10_000,
              **options: str) -> DataFrame:
    """Scan a whole table, in parallel slices when a numeric partition column is given.

    Without bounds a JDBC scan is a single task; with ``partition_column``,
    ``lower_bound``, ``upper_bound`` and ``num_partitions`` Spark issues one
    range query per slice (the bounds only shape the slices, no row is skipped).
    """
    reader = (spark.read.format("jdbc")
              .option("url", url).option("dbtable", table)
              .option("user", user).option("password", password)
              .option("fetchsize", fetch_size))
    if driver:
        reader = reader.option("driver", driver)
    if partition_column:
        if None in (lower_bound, upper_bound, num_partitions):
            raise ValueError("a partition column needs lower_bound, upper_bound and num_partitions")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, user: str, password: str,
               mode: str = "overwrite", batch_size: int = 5000, driver: str | None = None,
               num_partitions: int | None = None, truncate: bool = True, **options: str) -> None:
    """Insert ``df`` into a table in batches of ``batch_size`` rows.

    Reports use ``overwrite`` (with ``truncate`` the table definition is kept);
    archives use ``append``, which is at-least-once when a task is retried.
    ``num_partitions`` caps the number of concurrent connections.
    """
    writer = (df.write.format("jdbc").mode(mode)
              .option("url", url).option("dbtable", table)
              .option("user", user).option("password", password)
              .option("batchsize", batch_size).option("truncate", str(truncate).lower()))
    if driver:
        writer = writer.option("driver", driver)
    if num_partitions:
        writer = writer.option("numPartitions", num_partitions)
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save()


def hashtags_to_json(posts: DataFrame) -> DataFrame:
    """Send ``hashtags`` as JSON text, for databases without array columns."""
    return posts.withColumn("hashtags", F.to_json("hashtags"))


def hashtags_from_json(posts: DataFrame) -> DataFrame:
    """Turn ``hashtags`` sent as JSON text back into an array."""
    return posts.withColumn("hashtags", F.from_json("hashtags", "array<string>"))
