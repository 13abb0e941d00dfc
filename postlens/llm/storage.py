"""Intermediate tables in the shared folder that all executors reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.session import run_dir


class Workspace:
    """A new folder under ``spark.checkpoint.dir`` for one run's tables.

    A saved table cuts the lineage: later steps read it back, so an executor
    lost in between costs only the tasks that it was running.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.path = run_dir(spark, job)
        self.tables = 0

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return the stored rows."""
        self.tables += 1
        path = f"{self.path}/{self.tables}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
