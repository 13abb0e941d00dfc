"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.session import table_dir, use_utc
from postlens.sources.tables import write_table


def prepare(spark: SparkSession) -> None:
    """Jobs bucket times in UTC whatever the caller's session says."""
    use_utc(spark)


def store_report(spark: SparkSession, data_dir: str, df: DataFrame, table: str, job: str) -> DataFrame:
    """Overwrite report table ``table`` with ``df`` and return the stored rows."""
    path = f"{table_dir(spark, data_dir, job)}/{table}"
    write_table(df, path, mode="overwrite")
    return spark.read.parquet(path)
