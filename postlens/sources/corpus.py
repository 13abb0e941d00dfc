"""The labelled sentiment corpus in its six-column layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.schemas import LABELED


def read_labeled_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless single-line CSV with a declared schema; keep target and text.

    '"' is both quote and escape. Lines that fail to parse are dropped; as Spark
    checks only the selected columns, a line with a bad id but a good target and
    text stays, and a short line stays with null text.
    """
    return (spark.read
            .schema(LABELED)
            .option("header", "false")
            .option("multiLine", "false")
            .option("quote", '"')
            .option("escape", '"')
            .option("mode", "DROPMALFORMED")
            .csv(path)
            .select("target", "text"))


def read_labeled(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the corpus as parquet (declared schema) or CSV; keep target and text."""
    if fmt == "csv":
        return read_labeled_csv(spark, path)
    return spark.read.schema(LABELED).parquet(path).select("target", "text")
