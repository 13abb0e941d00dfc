"""Report export to CSV and typed loading of exported reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


# Fields are quoted and quotes doubled, so that any text comes back as it was:
# line breaks, quotes, backslashes and outer spaces.
TEXT_AS_IS = {"header": "true", "dateFormat": "yyyy-MM-dd", "quote": '"', "escape": '"',
              "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def export_report_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a report as CSV with a header, replacing the folder's contents.

    Dates are written as yyyy-MM-dd and nulls as empty fields. ``single_file``
    writes one part file; use it only for reports of bounded size (one row per
    day or label, a top-n list), never for per-post tables.
    """
    if single_file:
        df = df.coalesce(1)
    df.write.mode("overwrite").options(**TEXT_AS_IS, nullValue="", emptyValue="").csv(path)


def read_report_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Load an exported report with a declared schema; empty fields are null."""
    return spark.read.schema(schema).options(**TEXT_AS_IS, multiLine="true", mode="FAILFAST").csv(path)
