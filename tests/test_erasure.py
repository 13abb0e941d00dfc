"""Erasing accounts: the right rows go, from every file, also after a stop midway."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
import pytest

from postlens.plans import erasure
from postlens.streaming.sinks import read_batches, write_batch
from tests.conftest import as_multiset, assert_same_rows

SCHEMA = "id string, username string, note string"
# Made-up posts; "gone" asks for erasure.
POSTS = [[("1", "gone", "a"), ("2", "ann", "b"), ("3", None, "c")], [("4", "ann", "d"), (None, None, "e")], [("5", "gone", "f")]]
SCORES = [[("1", None, "g"), ("1", "ann", "h"), ("3", "gone", "i"), ("2", None, "j")], [("9", "Gone", "k")]]
LEFT = ["b", "d", "e"], ["h", "j", "k"]


@pytest.fixture
def tables(spark, tmp_dir):
    for name, batches in (("posts", POSTS), ("scores", SCORES)):
        for number, rows in enumerate(batches):
            write_batch(spark.createDataFrame(rows, SCHEMA), f"{tmp_dir}/{name}", number)
    schema = spark.createDataFrame([], SCHEMA).schema
    return {f"{tmp_dir}/{name}": schema for name in ("posts", "scores")}


def notes(spark, tables):
    return tuple(sorted(row.note for row in read_batches(spark, path, schema).collect()) for path, schema in tables.items())


def test_rows_of_an_account_leave_every_file(spark, tables, tmp_dir):
    untouched = glob.glob(f"{tmp_dir}/posts/batch_id=1/*.parquet")
    for _ in range(2):
        erasure.erase_accounts(spark, ["gone"], tables, f"{tmp_dir}/work")
        assert notes(spark, tables) == LEFT
    assert glob.glob(f"{tmp_dir}/posts/batch_id=1/*.parquet") == untouched
    kept = [row for file in glob.glob(f"{tmp_dir}/**/*.parquet", recursive=True)
            for row in pq.ParquetFile(file).read().to_pylist() if "note" in row]
    assert sorted(row["note"] for row in kept) == sorted(LEFT[0] + LEFT[1])


@pytest.mark.parametrize("writes", range(3))
def test_a_stopped_run_is_repeated(spark, tables, tmp_dir, monkeypatch, writes):
    left = [writes]

    def stop_midway(df, path, batch):
        if not left[0]:
            # As a lost write leaves it: the old files are gone, the new ones not there.
            df.limit(0).write.mode("overwrite").parquet(f"{path}/batch_id={batch}")
            raise InterruptedError
        left[0] -= 1
        write_batch(df, path, batch)

    monkeypatch.setattr(erasure, "write_batch", stop_midway)
    try:
        erasure.erase_accounts(spark, ["gone"], tables, f"{tmp_dir}/work")
    except InterruptedError:
        pass
    monkeypatch.undo()
    erasure.erase_accounts(spark, ["gone"], tables, f"{tmp_dir}/work")
    assert notes(spark, tables) == LEFT
    write_batch(spark.createDataFrame([("7", "eve", "new")], SCHEMA), list(tables)[0], 0)
    erasure.erase_accounts(spark, ["gone"], tables, f"{tmp_dir}/work")
    assert "new" in notes(spark, tables)[0]


def test_erasure_matches_sql(spark, odd):
    assert_same_rows(erasure.account_erasure(spark, odd), erasure.ACCOUNT_ERASURE_SQL, odd)
    assert as_multiset(erasure.account_erasure(spark, odd, usernames=()).select("source").collect())
