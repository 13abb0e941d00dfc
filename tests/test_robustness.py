"""Overwritten tables, strict payloads and times, replays without rows, and the command's start."""

from __future__ import annotations

import os
import subprocess
import sys

from pyspark.sql import functions as F

from postlens.functions.time import parse_iso_instant
from postlens.operators import evaluation, ingest
from postlens.plans import reports
from postlens.schemas import POST
from postlens.session import table_dir
from postlens.streaming.sinks import read_batches, write_batch


def test_report_table_is_overwritten_in_place(spark, tmp_dir):
    folder = table_dir(spark, tmp_dir, "daily_posts_report")
    for count in (3, 2):
        posts = spark.range(count).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in POST))
        posts.write.mode("overwrite").parquet(f"{tmp_dir}/posts_archive.parquet")
        assert [r.posts_count for r in reports.daily_posts_report(spark, tmp_dir).collect()] == [count]
    assert len(os.listdir(folder)) == 1


def test_only_complete_json_objects_are_messages(spark):
    # Deliberately broken payloads, made up for this test.
    payloads = ['{"id":"1"}', "{'id':'2'}", '{"id":"3"} junk', '{"id":"4","favourites":NaN}', '{"id":"5"},{"id":"6"}',
                '{"id":"7","username":{"a":1},"favourites":"x"}', "[]", "", None, "{}", '{"id":"8","content":"[a] {b}"}']
    entries = spark.createDataFrame([(0, i, p) for i, p in enumerate(payloads)], "partition int, offset long, value string")
    decoded = {r.offset: r for r in ingest.decode_messages(entries).collect()}
    assert {i: r.id for i, r in decoded.items() if r.id} == {0: "1", 5: "7", 10: "8"}
    assert decoded[5].username is None and decoded[5].favourites is None and decoded[10].content == "[a] {b}"
    reasons = {r.offset: r.reason for r in ingest.dead_letter_messages(entries).collect()}
    assert reasons == {i: "corrupt" for i in (1, 2, 3, 4, 6, 7, 8)} | {9: "missing_id"}


def test_only_exact_times_are_read(spark):
    texts = ["2026-02-03T04:05:06Z", "2026-02-03T04:05:06+01:00", " 2026-02-03T04:05:06Z", "2026-02-03T04:05:06Z\n",
             "2026-02-03T04:05:06+0000"]
    times = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_iso_instant(F.col("t"), True).isNull()).collect()
    assert [r[0] for r in times] == [False, False, True, True, True]


def test_replay_without_rows_clears_its_batch(spark, tmp_dir):
    rows = spark.range(3)
    for batch, part in ((0, rows), (1, rows), (1, rows.limit(0))):
        write_batch(part, f"{tmp_dir}/table", batch)
    assert read_batches(spark, f"{tmp_dir}/table", rows.schema).count() == 3


def test_quality_of_no_predictions_is_null(spark):
    none = spark.createDataFrame([], "label double, prediction double")
    assert evaluation.evaluate_accuracy(none).first()[0] is None and evaluation.evaluate_f1(none).first()[0] is None


def test_command_starts_from_another_folder(tmp_dir):
    script = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "run_postlens.py")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    run = subprocess.run([sys.executable, script, "--help"], cwd=tmp_dir, env=env, capture_output=True, text=True, timeout=120)
    assert run.returncode == 0 and "reports" in run.stdout
