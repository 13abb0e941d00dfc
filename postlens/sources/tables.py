"""Parquet tables in a folder, one table per ``<name>.parquet`` path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from postlens.schemas import POST


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """Path of a table for a file stream source.

    A file stream needs a folder or a glob; this glob matches the table whether
    it is one file or a folder of part files.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in whatever store it names."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def any_path(spark: SparkSession, pattern: str) -> bool:
    """Whether anything matches ``pattern``, a path that may hold wildcards."""
    place = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    return bool(place.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(place))


def finished_folders(spark: SparkSession, path: str, column: str) -> list[int]:
    """The numbers n, ascending, whose folder ``path/column=n`` was written to the end."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{column}=*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks) or []
    return sorted(int(mark.getPath().getParent().getName().split("=")[1]) for mark in found)


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read one table; with ``schema`` the columns are declared, never inferred."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The post archive table ``posts_archive``."""
    return read_table(spark, data_dir, "posts_archive", POST)


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a parquet table; reports are replaced on every run."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
