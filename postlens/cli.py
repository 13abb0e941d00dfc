"""Command line for the production jobs; run it with ``spark-submit``.

    spark-submit run_postlens.py reports --posts s3://.../posts_archive --out s3://.../reports
    spark-submit run_postlens.py train   --corpus s3://.../labeled_posts --model s3://.../model
    spark-submit run_postlens.py score   --posts s3://.../posts_archive --model s3://.../model \\
                                         --out s3://.../posts_sentiment --daily-csv s3://.../daily
    spark-submit run_postlens.py score-new --posts s3://.../posts_archive --model s3://.../model \\
                                         --scores s3://.../post_scores --run-number 12
    spark-submit run_postlens.py charts  --scored s3://.../posts_sentiment --posts s3://.../posts_archive \\
                                         --out s3://.../charts
    spark-submit run_postlens.py ingest  --statuses s3://.../landed --topic s3://.../topic \\
                                         --errors s3://.../errors [--stream --checkpoint ...]
    spark-submit run_postlens.py streams --root s3://.../postlens \\
                                         (--topic-path s3://.../dumps | --kafka-bootstrap host:9092)
    spark-submit run_postlens.py compact --root s3://.../postlens
"""

from __future__ import annotations

import argparse
import json
import sys

from postlens.operators.sentiment import binarize_labels, load_model, sample_rows, sentiment_daily
from postlens.plans.ingest import ingest_statuses
from postlens.plans.reports import run_batch_reports
from postlens.plans.sentiment import append_new_scores, export_charts, score_and_store, train_and_save
from postlens.schemas import POST, SCORED_POST, require_columns
from postlens.session import build_session, use_utc
from postlens.sources.corpus import read_labeled
from postlens.sources.messages import read_message_stream
from postlens.sources.report_files import export_report_csv
from postlens.sources.statuses import read_statuses
from postlens.streaming.jobs import (
    TopicJobPaths,
    Trigger,
    compact_archive,
    run_streams,
    start_feed_ingest,
    start_scoring,
)


def _session(streaming: bool = False):
    return build_session(app_name="postlens", streaming=streaming)


def _reports(args) -> None:
    spark = _session()
    posts = spark.read.parquet(args.posts)
    require_columns(posts, POST)
    print(json.dumps(run_batch_reports(spark, posts, args.out, args.min_posts)))


def _train(args) -> None:
    spark = _session()
    corpus = binarize_labels(read_labeled(spark, args.corpus, args.format))
    corpus = sample_rows(corpus, args.sample_fraction, seed=args.seed)
    key = None
    if args.split_by_text:
        key = "text"
    _, metrics = train_and_save(corpus, args.model, seed=args.seed, split_key=key)
    print(json.dumps(metrics))


def _score(args) -> None:
    spark = _session()
    use_utc(spark)
    posts = spark.read.parquet(args.posts)
    require_columns(posts, POST)
    scored = score_and_store(spark, load_model(args.model), posts, args.out)
    if args.daily_csv:
        export_report_csv(sentiment_daily(scored), args.daily_csv)


def _score_new(args) -> None:
    spark = _session()
    use_utc(spark)
    posts = spark.read.parquet(args.posts)
    require_columns(posts, POST)
    new = append_new_scores(spark, load_model(args.model), posts, args.scores, args.run_number)
    print(json.dumps({"scored": new.count()}))


def _charts(args) -> None:
    spark = _session()
    use_utc(spark)
    scored = spark.read.schema(SCORED_POST).parquet(args.scored)
    export_charts(scored, spark.read.parquet(args.posts), args.out, args.top, args.min_count)


def _compact(args) -> None:
    spark = _session()
    paths = TopicJobPaths(args.root)
    print(json.dumps({"upto_batch": compact_archive(spark, paths.archive, paths.archive_compacted)}))


def _ingest(args) -> None:
    spark = _session()
    if args.stream:
        statuses = read_statuses(spark, args.statuses, streaming=True, fmt=args.format)
        start_feed_ingest(statuses, args.topic, args.errors, args.checkpoint,
                          args.keywords, args.langs).awaitTermination()
    else:
        ingest_statuses(read_statuses(spark, args.statuses, fmt=args.format), args.topic, args.errors,
                        args.keywords, args.langs)


def _streams(args) -> None:
    spark = _session(streaming=True)
    kafka = None
    if args.kafka_bootstrap:
        kafka = {"kafka.bootstrap.servers": args.kafka_bootstrap, "subscribe": args.kafka_topic}
        if args.max_offsets_per_trigger:
            kafka["maxOffsetsPerTrigger"] = str(args.max_offsets_per_trigger)

    def source():
        if kafka:
            return read_message_stream(spark, kafka=kafka, starting=args.starting)
        return read_message_stream(spark, path=args.topic_path, starting=args.starting,
                                   max_files_per_trigger=args.max_files_per_trigger,
                                   positions=paths.checkpoint("start"))

    trigger = Trigger(available_now=True) if args.once else Trigger()
    paths = TopicJobPaths(args.root)
    queries = run_streams(source, paths, args.window, args.watermark, trigger=trigger)
    if args.score_model:
        queries.append(start_scoring(source(), load_model(args.score_model),
                                     paths.scores, paths.checkpoint("scoring"),
                                     trigger))
    if args.once:
        for query in queries:
            query.awaitTermination()
    else:
        spark.streams.awaitAnyTermination()


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="postlens")
    sub = p.add_subparsers(dest="job", required=True)

    r = sub.add_parser("reports", help="overwrite the six archive report tables")
    r.add_argument("--posts", required=True)
    r.add_argument("--out", required=True)
    r.add_argument("--min-posts", type=int, default=5)
    r.set_defaults(run=_reports)

    t = sub.add_parser("train", help="train, evaluate and save the sentiment model")
    t.add_argument("--corpus", required=True)
    t.add_argument("--model", required=True)
    t.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    t.add_argument("--sample-fraction", type=float, default=1.0)
    t.add_argument("--seed", type=int, default=42)
    t.add_argument("--split-by-text", action="store_true",
                   help="split on a hash of the text: no partition sort, repeats stay together")
    t.set_defaults(run=_train)

    s = sub.add_parser("score", help="score archived posts and overwrite the scored table")
    s.add_argument("--posts", required=True)
    s.add_argument("--model", required=True)
    s.add_argument("--out", required=True)
    s.add_argument("--daily-csv")
    s.set_defaults(run=_score)

    n = sub.add_parser("score-new", help="score only posts that no earlier run has scored")
    n.add_argument("--posts", required=True)
    n.add_argument("--model", required=True)
    n.add_argument("--scores", required=True, help="folder of all runs' scores")
    n.add_argument("--run-number", type=int, required=True,
                   help="a new number for each run; repeat it to repeat a run that failed")
    n.set_defaults(run=_score_new)

    c = sub.add_parser("charts", help="export the chart data: daily sentiment, label counts, top hashtags")
    c.add_argument("--scored", required=True)
    c.add_argument("--posts", required=True)
    c.add_argument("--out", required=True)
    c.add_argument("--top", type=int, default=30)
    c.add_argument("--min-count", type=int, default=1)
    c.set_defaults(run=_charts)

    i = sub.add_parser("ingest", help="validate, flatten and filter landed statuses")
    i.add_argument("--statuses", required=True)
    i.add_argument("--format", choices=("parquet", "json"), default="json")
    i.add_argument("--topic", required=True)
    i.add_argument("--errors", required=True)
    i.add_argument("--keywords", nargs="*", default=["data", "ai", "cloud", "spark"])
    i.add_argument("--langs", nargs="*", default=["en", "fr", "und"])
    i.add_argument("--stream", action="store_true")
    i.add_argument("--checkpoint")
    i.set_defaults(run=_ingest)

    k = sub.add_parser("compact", help="fold the archive stream's small batches into larger files")
    k.add_argument("--root", required=True, help="the folder given to streams")
    k.set_defaults(run=_compact)

    st = sub.add_parser("streams", help="run the archive and window metric streams")
    st.add_argument("--root", required=True)
    st.add_argument("--topic-path")
    st.add_argument("--kafka-bootstrap")
    st.add_argument("--kafka-topic", default="social_posts")
    st.add_argument("--starting", choices=("latest", "earliest"), default="latest")
    st.add_argument("--window", default="1 minute")
    st.add_argument("--watermark")
    st.add_argument("--score-model", help="also score new posts with the model saved here")
    st.add_argument("--once", action="store_true",
                    help="drain everything available, then stop (for scheduled catch-up runs)")
    st.add_argument("--max-offsets-per-trigger", type=int, default=None,
                    help="bound each micro-batch read from Kafka")
    st.add_argument("--max-files-per-trigger", type=int, default=64,
                    help="bound each micro-batch read from landed dumps")
    st.set_defaults(run=_streams)
    return p


def main(argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)
    if args.job == "ingest" and args.stream and not args.checkpoint:
        sys.exit("--stream needs --checkpoint")
    if args.job == "streams" and not (args.topic_path or args.kafka_bootstrap):
        sys.exit("give --topic-path or --kafka-bootstrap")
    args.run(args)


if __name__ == "__main__":
    main()
