"""Raw statuses landed from the public feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.schemas import STATUS


def read_statuses(spark: SparkSession, path: str, streaming: bool = False,
                  fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Read landed statuses under the fixed nested schema, in batch or as a stream.

    Batch and stream share one declared schema, so an all-null field keeps its
    type and no inference pass runs over the data. ``fmt`` is ``parquet`` for
    landed tables or ``json`` for JSON-lines dumps of the feed.
    """
    reader = spark.readStream if streaming else spark.read
    reader = reader.schema(STATUS).format(fmt)
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)
