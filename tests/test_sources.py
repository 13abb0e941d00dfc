"""Readers and writers: corpus CSV, report CSV, message round trips, statuses."""

from __future__ import annotations

import datetime as dt
import json
import os

from postlens.operators import ingest as I
from postlens.schemas import POST, POSTS_PER_DAY, STATUS
from postlens.sources.messages import read_messages, write_messages
from postlens.sources.report_files import export_report_csv, read_report_csv
from postlens.sources.statuses import read_statuses
from tests.conftest import as_multiset


def test_report_csv_round_trip_keeps_null_day(spark, tmp_dir):
    report = spark.createDataFrame([(dt.date(2026, 2, 2), 3), (None, 1)], POSTS_PER_DAY)
    path = f"{tmp_dir}/report"
    export_report_csv(report, path)
    export_report_csv(report, path)
    header = [open(os.path.join(path, f)).readline().strip()
              for f in os.listdir(path) if f.endswith(".csv")]
    assert set(header) <= {"day,posts_count", ""}
    back = read_report_csv(spark, path, POSTS_PER_DAY)
    assert as_multiset(back.collect()) == as_multiset(report.collect())


def test_publish_then_decode_gives_back_the_rows(spark, odd, tmp_dir):
    archive = spark.read.schema(POST).parquet(f"{odd}/posts_archive.parquet")
    messages = I.publish_messages(archive)
    for row in messages.limit(50).collect():
        payload = json.loads(row.value)
        assert list(payload) == ["id", "created_at", "username", "user_id", "language",
                                 "content_html", "content", "hashtags", "favourites", "reblogs"]
    path = f"{tmp_dir}/topic"
    write_messages(messages, path=path)
    text = spark.read.text(path)
    back = I.archive_rows(I.to_posts(I.decode_messages(text, keep=())))
    assert as_multiset(back.collect()) == as_multiset(archive.collect())


def test_statuses_as_json_lines_batch_and_stream(spark, odd, tmp_dir):
    statuses = read_statuses(spark, f"{odd}/statuses.parquet")
    path = f"{tmp_dir}/landed"
    statuses.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path)
    batch = read_statuses(spark, path, fmt="json")
    assert batch.schema == STATUS
    assert as_multiset(batch.collect()) == as_multiset(statuses.collect())
    stream = read_statuses(spark, path, streaming=True, fmt="json")
    query = stream.writeStream.format("memory").queryName("landed_statuses").start()
    query.processAllAvailable()
    query.stop()
    assert as_multiset(spark.table("landed_statuses").collect()) == as_multiset(statuses.collect())


def test_read_messages_of_a_dump(spark, sf0001):
    entries = read_messages(spark, f"{sf0001}/feed_messages.parquet")
    assert entries.count() == spark.read.parquet(f"{sf0001}/feed_messages.parquet").count()


def test_jdbc_helpers_without_a_database(spark, odd):
    import pytest
    from postlens.sources.jdbc import hashtags_from_json, hashtags_to_json, read_jdbc
    with pytest.raises(ValueError):
        read_jdbc(spark, "jdbc:none://", "t", user="u", password="p", partition_column="id")
    archive = spark.read.schema(POST).parquet(f"{odd}/posts_archive.parquet")
    sent = hashtags_to_json(archive)
    assert dict(sent.dtypes)["hashtags"] == "string"
    assert as_multiset(hashtags_from_json(sent).collect()) == as_multiset(archive.collect())


def test_require_columns_names_what_is_missing(spark):
    import pytest
    from postlens.schemas import require_columns
    df = spark.createDataFrame([("1",)], "id string")
    with pytest.raises(ValueError, match="created_at"):
        require_columns(df, POST)


def test_report_csv_keeps_any_text(spark, tmp_dir):
    from postlens.schemas import HASHTAG_COUNT
    from postlens.sources.report_files import export_report_csv, read_report_csv
    # Made-up tags for the test.
    tags = [" outer ", "two\nlines", "cr\r\nlf", 'say "hi"', "a,b", "back\\slash", "\\", '"', "'", "\t", "#x", "été 😀"]
    rows = spark.createDataFrame([(tag, i) for i, tag in enumerate(tags)], HASHTAG_COUNT)
    export_report_csv(rows, f"{tmp_dir}/tags", single_file=True)
    export_report_csv(rows, f"{tmp_dir}/tags")
    assert sorted((r.n, r.hashtag) for r in read_report_csv(spark, f"{tmp_dir}/tags", HASHTAG_COUNT).collect()) == \
        list(enumerate(tags))
