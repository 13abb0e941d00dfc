"""Stream jobs: final tables equal the batch statement, across batches,
restarts, replays and late data."""

from __future__ import annotations

import json
import os
import time
from collections import Counter

import pyarrow.parquet as pq
import pytest

from postlens.plans import ingest as PI
from postlens.sources.messages import read_message_stream
from postlens.sources.statuses import read_statuses
from postlens.streaming import jobs as J
from tests.conftest import as_multiset, assert_same_rows, duck_rows


def land(table_path: str, folder: str, parts: int, start: int = 0, sort_by: str | None = None) -> list[str]:
    """Split a table into ``parts`` files in ``folder``, oldest first."""
    table = pq.read_table(table_path)
    if sort_by:
        table = table.sort_by(sort_by)
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = f"{folder}/part-{start + i:03d}.parquet"
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (time.time() + i, time.time() + i))
        paths.append(path)
    return paths


def drain(query):
    query.awaitTermination()
    assert query.exception() is None


def test_archive_over_batches_restart_and_replay(spark, sf001, tmp_dir):
    table = pq.read_table(f"{sf001}/feed_messages.parquet").sort_by("timestamp")
    half = table.num_rows // 2
    landing = f"{tmp_dir}/landing"
    os.makedirs(landing)
    pq.write_table(table.slice(0, half // 2), f"{landing}/part-000.parquet")
    os.utime(f"{landing}/part-000.parquet", (time.time() - 10, time.time() - 10))
    pq.write_table(table.slice(half // 2, half - half // 2), f"{landing}/part-001.parquet")
    paths = J.TopicJobPaths(f"{tmp_dir}/run")

    def run():
        source = read_message_stream(spark, path=landing, starting="earliest", max_files_per_trigger=1)
        drain(J.start_archive(source, paths.archive, paths.quarantine, paths.checkpoint("archive"),
                              J.Trigger(available_now=True)))

    run()
    first_run = J.read_archive(spark, paths.archive).count()
    assert first_run > 0
    # More entries land after a stop; the restarted query reads only those.
    staged = f"{tmp_dir}/staged"
    os.makedirs(staged)
    pq.write_table(table.slice(half, table.num_rows - half), f"{staged}/part-002.parquet")
    os.replace(f"{staged}/part-002.parquet", f"{landing}/part-002.parquet")
    run()
    archive = J.read_batches(spark, paths.archive, J.POST, with_batch_id=True)
    assert archive.select("batch_id").distinct().count() == 3
    want = duck_rows(PI.ARCHIVED_MESSAGES_SQL, sf001)
    assert as_multiset(J.read_archive(spark, paths.archive).collect()) == as_multiset(want)
    # The first batch is handed to the sink again under its batch id.
    first = spark.read.parquet(f"{landing}/part-000.parquet")
    J.write_archive_batch(first, 0, paths.archive, paths.quarantine)
    assert as_multiset(J.read_archive(spark, paths.archive).collect()) == as_multiset(want)
    quarantine = duck_rows(PI.DEAD_LETTER_MESSAGES_SQL, sf001)
    assert as_multiset(J.read_quarantine(spark, paths.quarantine).collect()) == as_multiset(quarantine)


def test_window_streams_over_many_batches_equal_batch(spark, sf001, tmp_dir):
    landing = f"{tmp_dir}/landing"
    land(f"{sf001}/feed_messages.parquet", landing, 4, sort_by="timestamp")
    paths = J.TopicJobPaths(f"{tmp_dir}/run")
    queries = J.run_streams(lambda: read_message_stream(spark, path=landing, starting="earliest", max_files_per_trigger=1),
                          paths, trigger=J.Trigger(available_now=True))
    for q in queries:
        drain(q)
    changelog = J.read_changelog(spark, paths.lang_changelog, J.LANG_WINDOW)
    assert changelog.select("batch_id").distinct().count() == 4
    assert_same_rows(J.latest_lang_windows(spark, paths.lang_changelog), PI.MESSAGE_LANG_WINDOW_SQL, sf001)
    assert_same_rows(J.latest_user_windows(spark, paths.user_changelog), PI.MESSAGE_USER_WINDOW_SQL, sf001)
    assert_same_rows(J.read_latest(spark, paths.lang_latest, J.LANG_WINDOW), PI.MESSAGE_LANG_WINDOW_SQL, sf001)
    assert_same_rows(J.read_latest(spark, paths.user_latest, J.USER_WINDOW), PI.MESSAGE_USER_WINDOW_SQL, sf001)
    assert_same_rows(J.read_archive(spark, paths.archive), PI.ARCHIVED_MESSAGES_SQL, sf001)


def _message(i, created_at):
    # Made-up message for the test.
    return json.dumps({"id": str(i), "created_at": created_at, "username": "u", "user_id": "1",
                       "language": "en", "content_html": "", "content": "abc", "hashtags": [],
                       "favourites": 0, "reblogs": 0})


@pytest.mark.parametrize("watermark,final", [(None, 3), ("10 minutes", 2)])
def test_late_entries_with_and_without_watermark(spark, tmp_dir, watermark, final):
    import pyarrow as pa
    batches = [["2026-02-02T00:00:10Z"], ["2026-02-02T00:00:20Z", "2026-02-02T01:00:00Z"],
               ["2026-02-02T01:00:30Z"], ["2026-02-02T00:00:30Z"]]
    landing = f"{tmp_dir}/landing"
    os.makedirs(landing)
    offset = 0
    for b, times in enumerate(batches):
        rows = []
        for t in times:
            rows.append({"partition": 0, "offset": offset, "timestamp": None, "topic": "t",
                         "value": _message(offset, t).encode()})
            offset += 1
        path = f"{landing}/part-{b:03d}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, schema=pa.schema([
            ("partition", pa.int32()), ("offset", pa.int64()), ("timestamp", pa.timestamp("us", "UTC")),
            ("topic", pa.string()), ("value", pa.binary())])), path)
        os.utime(path, (time.time() + b, time.time() + b))
    changelog = f"{tmp_dir}/changelog"
    source = read_message_stream(spark, path=landing, starting="earliest", max_files_per_trigger=1)
    drain(J.start_lang_windows(source, changelog, f"{tmp_dir}/chk", watermark=watermark,
                               trigger=J.Trigger(available_now=True)))
    latest = {r.window_start.strftime("%H:%M"): r.posts_count
              for r in J.latest_lang_windows(spark, changelog).collect()}
    assert latest["00:00"] == final
    assert latest["01:00"] == 2


def test_feed_ingest_stream_equals_batch(spark, odd, tmp_dir):
    landing = f"{tmp_dir}/landing"
    land(f"{odd}/statuses.parquet", landing, 3, sort_by="received_at")
    statuses = read_statuses(spark, landing, streaming=True, max_files_per_trigger=1)
    drain(J.start_feed_ingest(statuses, f"{tmp_dir}/topic", f"{tmp_dir}/errors", f"{tmp_dir}/chk",
                              trigger=J.Trigger(available_now=True)))
    got = Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r)
                  for r in J.read_published(spark, f"{tmp_dir}/topic").collect())
    want = Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r)
                   for r in PI.feed_ingest(spark, odd).collect())
    assert got == want
    errors = J.read_status_errors(spark, f"{tmp_dir}/errors").count()
    assert errors == PI.dead_letter_statuses(spark, odd).count()


def test_snapshot_then_newer_batches_give_the_latest_view(spark, sf001, tmp_dir):
    from postlens.streaming.sinks import latest_from_snapshot, snapshot_latest
    landing = f"{tmp_dir}/landing"
    files = land(f"{sf001}/feed_messages.parquet", landing, 4, sort_by="timestamp")
    staged = f"{tmp_dir}/staged"
    os.makedirs(staged)
    for path in files[2:]:
        os.replace(path, f"{staged}/{os.path.basename(path)}")
    changelog, snapshot, chk = f"{tmp_dir}/changelog", f"{tmp_dir}/snapshot", f"{tmp_dir}/chk"

    def run():
        source = read_message_stream(spark, path=landing, starting="earliest", max_files_per_trigger=1)
        drain(J.start_lang_windows(source, changelog, chk, trigger=J.Trigger(available_now=True)))

    run()
    keys = ["window_start", "lang"]
    assert snapshot_latest(spark, changelog, snapshot, keys, J.LANG_WINDOW) == 1
    for path in files[2:]:
        os.replace(f"{staged}/{os.path.basename(path)}", path)
        os.utime(path, None)
    run()
    current = latest_from_snapshot(spark, changelog, snapshot, keys, J.LANG_WINDOW)
    assert_same_rows(current, PI.MESSAGE_LANG_WINDOW_SQL, sf001)


def test_compacted_archive_plus_newer_batches(spark, sf001, tmp_dir):
    from postlens.streaming.sinks import compact_batches, read_compacted
    landing = f"{tmp_dir}/landing"
    files = land(f"{sf001}/feed_messages.parquet", landing, 3, sort_by="timestamp")
    staged = f"{tmp_dir}/staged"
    os.makedirs(staged)
    os.replace(files[2], f"{staged}/last.parquet")
    paths = J.TopicJobPaths(f"{tmp_dir}/run")

    def run():
        source = read_message_stream(spark, path=landing, starting="earliest", max_files_per_trigger=1)
        drain(J.start_archive(source, paths.archive, paths.quarantine, paths.checkpoint("archive"),
                              J.Trigger(available_now=True)))

    compact = f"{tmp_dir}/compact"
    assert compact_batches(spark, paths.archive, compact, J.POST) is None
    run()
    assert compact_batches(spark, paths.archive, compact, J.POST, partition_by=["lang"]) == 1
    os.replace(f"{staged}/last.parquet", files[2])
    os.utime(files[2], None)
    run()
    assert_same_rows(read_compacted(spark, paths.archive, compact, J.POST), PI.ARCHIVED_MESSAGES_SQL, sf001)


def test_feed_ingest_stream_resumes_without_loss_or_doubles(spark, odd, tmp_dir):
    landing = f"{tmp_dir}/landing"
    files = land(f"{odd}/statuses.parquet", landing, 3, sort_by="received_at")
    staged = f"{tmp_dir}/staged"
    os.makedirs(staged)
    os.replace(files[2], f"{staged}/last.parquet")

    def run():
        statuses = read_statuses(spark, landing, streaming=True, max_files_per_trigger=1)
        drain(J.start_feed_ingest(statuses, f"{tmp_dir}/topic", f"{tmp_dir}/errors", f"{tmp_dir}/chk",
                                  trigger=J.Trigger(available_now=True)))

    run()
    os.replace(f"{staged}/last.parquet", files[2])
    os.utime(files[2], None)
    run()
    got = Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r)
                  for r in J.read_published(spark, f"{tmp_dir}/topic").collect())
    want = Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r)
                   for r in PI.feed_ingest(spark, odd).collect())
    assert got == want


def test_payload_copy_resumes_from_checkpoint(spark, sf001, tmp_dir):
    landing = f"{tmp_dir}/landing"
    files = land(f"{sf001}/feed_messages.parquet", landing, 2, sort_by="timestamp")
    staged = f"{tmp_dir}/staged"
    os.makedirs(staged)
    os.replace(files[1], f"{staged}/last.parquet")

    def run():
        source = read_message_stream(spark, path=landing, starting="earliest", max_files_per_trigger=1)
        drain(J.start_payload_copy(source, f"{tmp_dir}/payloads", f"{tmp_dir}/chk",
                                   J.Trigger(available_now=True)))

    run()
    os.replace(f"{staged}/last.parquet", files[1])
    os.utime(files[1], None)
    run()
    assert_same_rows(J.read_payloads(spark, f"{tmp_dir}/payloads"), PI.MESSAGE_PAYLOADS_SQL, sf001)


def stage(files: list[str], folder: str) -> None:
    """Take ``files`` away until ``unstage`` lands them."""
    os.makedirs(folder, exist_ok=True)
    for path in files:
        os.replace(path, f"{folder}/{os.path.basename(path)}")


def unstage(files: list[str], folder: str) -> None:
    for path in files:
        os.replace(f"{folder}/{os.path.basename(path)}", path)
        os.utime(path, None)


def test_latest_windows_after_late_data_restart_and_replay(spark, sf001, tmp_dir):
    landing = f"{tmp_dir}/landing"
    # Not sorted by time: every file has entries for windows of the others.
    files = land(f"{sf001}/feed_messages.parquet", landing, 4, sort_by="offset")
    stage(files[2:], f"{tmp_dir}/staged")
    changelog, latest = f"{tmp_dir}/changelog", f"{tmp_dir}/latest"

    def run():
        source = read_message_stream(spark, path=landing, starting="earliest", max_files_per_trigger=1)
        drain(J.start_user_windows(source, changelog, f"{tmp_dir}/chk", trigger=J.Trigger(available_now=True),
                                   latest_path=latest))

    run()
    unstage(files[2:], f"{tmp_dir}/staged")
    run()
    updates = J.read_changelog(spark, changelog, J.USER_WINDOW)
    assert updates.select("batch_id").distinct().count() == 4
    assert_same_rows(J.read_latest(spark, latest, J.USER_WINDOW), PI.MESSAGE_USER_WINDOW_SQL, sf001)
    for batch in (3, 3, 1, 0):
        J.write_window_batch(updates.where(f"batch_id = {batch}").drop("batch_id"), batch,
                             ["window_start", "username"], f"{tmp_dir}/replayed", latest)
        assert_same_rows(J.read_latest(spark, latest, J.USER_WINDOW), PI.MESSAGE_USER_WINDOW_SQL, sf001)


def test_merge_touches_only_parts_of_the_batch(spark, tmp_dir):
    from pyspark.sql import functions as F
    from postlens.streaming.sinks import merge_latest, read_latest
    schema = spark.createDataFrame([], "day string, who string, n int").schema

    def merge(rows, batch):
        merge_latest(spark.createDataFrame(rows, schema), f"{tmp_dir}/t", ["day", "who"], F.col("day"), batch)

    merge([("a", "x", 1), ("a", None, 1), ("b", "x", 1)], 0)
    before = {p: os.stat(p).st_mtime_ns for p in _files(f"{tmp_dir}/t/part=b")}
    merge([("a", None, 2)], 1)
    merge([("a", "y", 3), ("c", "x", 3)], 2)
    merge([], 3)
    assert before and before == {p: os.stat(p).st_mtime_ns for p in _files(f"{tmp_dir}/t/part=b")}
    assert sorted(map(tuple, read_latest(spark, f"{tmp_dir}/t", schema).collect()), key=repr) == \
        [("a", "x", 1), ("a", "y", 3), ("a", None, 2), ("b", "x", 1), ("c", "x", 3)]


def _files(folder):
    return [f"{at}/{name}" for at, _, names in os.walk(folder) for name in names if name.endswith(".parquet")]


def test_archive_from_the_latest_entry_on(spark, sf001, tmp_dir):
    landing = f"{tmp_dir}/landing"
    files = land(f"{sf001}/feed_messages.parquet", landing, 4, sort_by="offset")
    stage(files[1:], f"{tmp_dir}/staged")
    paths = J.TopicJobPaths(f"{tmp_dir}/run")

    def run():
        source = read_message_stream(spark, path=landing, starting="latest", positions=paths.checkpoint("start"))
        drain(J.start_archive(source, paths.archive, paths.quarantine, paths.checkpoint("archive"),
                              J.Trigger(available_now=True)))

    run()
    assert J.read_archive(spark, paths.archive).count() == 0
    for path in files[1:]:  # the second and third of these land while the query is stopped
        unstage([path], f"{tmp_dir}/staged")
        run()
    appended = f"(SELECT * FROM read_parquet({files[1:]!r}))"
    assert_same_rows(J.read_archive(spark, paths.archive),
                     PI.ARCHIVED_MESSAGES_SQL.replace("FROM feed_messages", f"FROM {appended}"), sf001)
    with pytest.raises(ValueError, match="positions"):
        read_message_stream(spark, path=landing)


def test_latest_start_on_a_topic_without_entries(spark, sf0001, tmp_dir):
    os.makedirs(f"{tmp_dir}/landing")
    source = read_message_stream(spark, path=f"{tmp_dir}/landing/*.parquet", positions=f"{tmp_dir}/start")
    land(f"{sf0001}/feed_messages.parquet", f"{tmp_dir}/landing", 1)
    drain(J.start_archive(source, f"{tmp_dir}/archive", f"{tmp_dir}/bad", f"{tmp_dir}/chk", J.Trigger(available_now=True)))
    assert_same_rows(J.read_archive(spark, f"{tmp_dir}/archive"), PI.ARCHIVED_MESSAGES_SQL, sf0001)


def test_compactions_fold_only_newer_batches(spark, sf001, tmp_dir):
    landing = f"{tmp_dir}/landing"
    files = land(f"{sf001}/feed_messages.parquet", landing, 4, sort_by="timestamp")
    stage(files[1:], f"{tmp_dir}/staged")
    paths = J.TopicJobPaths(f"{tmp_dir}/run")
    folded = []
    for number in range(4):
        if number:
            unstage([files[number]], f"{tmp_dir}/staged")
        source = read_message_stream(spark, path=landing, starting="earliest", max_files_per_trigger=1)
        drain(J.start_archive(source, paths.archive, paths.quarantine, paths.checkpoint("archive"),
                              J.Trigger(available_now=True)))
        if number in (1, 2):
            before = J.read_compacted_archive(spark, paths.archive, paths.archive_compacted).collect()
            assert J.compact_archive(spark, paths.archive, paths.archive_compacted) == number
            folded.append(set(_files(paths.archive_compacted)))
            assert as_multiset(before) == as_multiset(
                J.read_compacted_archive(spark, paths.archive, paths.archive_compacted).collect())
    assert folded[0] < folded[1]
    J.write_archive_batch(spark.read.parquet(files[0]), 0, paths.archive, paths.quarantine)
    whole = J.read_compacted_archive(spark, paths.archive, paths.archive_compacted)
    assert_same_rows(whole, PI.ARCHIVED_MESSAGES_SQL, sf001)
    opened = "".join(whole.inputFiles())
    assert "batch_id=3" in opened and "batch_id=2" not in opened
