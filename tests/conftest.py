"""Shared fixtures: one local Spark session and DuckDB views over the tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import SparkSession

TABLES = ("statuses", "feed_messages", "posts_archive", "labeled_posts", "post_scores")


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (environment variable TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]")
               .appName("postlens-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"


@pytest.fixture
def tmp_dir():
    return tempfile.mkdtemp(prefix="postlens-t-")


def duck_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run ``sql`` in DuckDB with each table registered as a view of its name."""
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = f"{data_dir}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def as_multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(df, sql: str, data_dir: str) -> None:
    """The DataFrame and the SQL give the same multiset of rows."""
    assert_equal_rows(df.collect(), duck_rows(sql, data_dir))


def assert_equal_rows(got, want) -> None:
    """The same multiset of rows; numbers may differ by the rounding of their sums."""
    got, want = as_multiset(got), as_multiset(want)
    assert sum(got.values()) == sum(want.values()), (sum(got.values()), sum(want.values()))
    missing, extra = (sorted((a - b).elements(), key=_without_fractions) for a, b in ((want, got), (got, want)))
    for one, other in zip(missing, extra):
        assert _without_fractions(one) == _without_fractions(other), (missing[:5], extra[:5])
        assert all(math.isclose(a, b, rel_tol=0, abs_tol=1.01e-6) for a, b in zip(one, other) if isinstance(a, float)), (one, other)


def _without_fractions(row: tuple) -> str:
    return repr([type(value) if isinstance(value, float) else value for value in row])
