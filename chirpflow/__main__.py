"""Command line: list, run or explain the named queries, or run a job.

    python -m chirpflow list
    python -m chirpflow run NAME TABLES_DIR [--show N | --output PATH] [--master URL]
    python -m chirpflow explain NAME TABLES_DIR
    python -m chirpflow stream JOB --source LOG --checkpoint DIR [outputs] [--interval 30s]
    python -m chirpflow publish TWEETS LOG [--partitions N] [--quarantine PATH]
    python -m chirpflow table JOB [inputs and outputs]

Table jobs: ``drain`` (--log --commits --output [--group]), ``rejects``
(--log --output), ``quarantine`` (--tweets --output), ``archive-dedupe``
(--archive --output), ``archive-merge`` (--archive --log --output) and
``archive-resume`` (--log --archive --commits).

Streaming jobs drain what is waiting and stop, unless ``--interval`` is
given; then they run until stopped, with a trigger every interval.  With
``--kafka HOST:PORT``, ``--source`` names a topic of those brokers, and so
does the output of ``filter`` (--sink) and ``count`` (--feed).
"""

from __future__ import annotations

import argparse
import sys

from chirpflow import schemas
from chirpflow.plans import QUERIES, table_jobs
from chirpflow.session import build_session
from chirpflow.sources import document_store, log_folder
from chirpflow.streaming import jobs

STREAM_JOBS = ("copy", "filter", "decode", "archive", "count", "watermark")
TABLE_JOBS = (
    "drain", "rejects", "quarantine", "archive-dedupe", "archive-merge", "archive-resume"
)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="chirpflow", description=__doc__.splitlines()[0])
    parser.add_argument("--master", default=None, help="Spark master URL")
    parser.add_argument("--log-level", default="ERROR", help="Spark log level")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list query names")
    for name in ("run", "explain"):
        sub = commands.add_parser(name)
        sub.add_argument("query", choices=sorted(QUERIES))
        sub.add_argument("tables_dir")
    run = commands.choices["run"]
    run.add_argument("--show", type=int, default=20, help="rows to print")
    run.add_argument("--output", default=None, help="write the result as Parquet here")

    stream = commands.add_parser("stream", help="run a streaming job")
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument("--source", required=True, help="log folder, Parquet file or topic")
    stream.add_argument("--kafka", metavar="SERVERS", help="read and publish topics of these brokers")
    stream.add_argument("--max-offsets", type=int, default=None, help="records per micro-batch of a topic")
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--sink", help="output folder (copy, filter, archive, watermark)")
    stream.add_argument("--store", metavar="FORMAT", help="Spark connector of a document store (archive)")
    stream.add_argument("--store-option", action="append", default=[], metavar="NAME=VALUE", help="option of the connector")
    stream.add_argument("--fields", help="field table folder (decode)")
    stream.add_argument("--rejects", help="reject table folder (decode)")
    stream.add_argument("--feed", help="count feed folder (count)")
    stream.add_argument("--state", help="state folder (count)")
    stream.add_argument("--tag", default="kafka", help="hashtag (filter)")
    stream.add_argument("--window", type=int, default=30, help="window seconds (count, watermark)")
    stream.add_argument("--grace", type=int, default=0, help="grace seconds (count)")
    stream.add_argument("--delay", default="0 seconds", help="watermark delay (watermark)")
    stream.add_argument(
        "--mode", default="update", choices=("update", "append"), help="output mode (watermark)"
    )
    stream.add_argument("--interval", default=None, help="trigger interval; run until stopped")
    stream.add_argument("--max-files", type=int, default=None, help="files per micro-batch")

    publish = commands.add_parser("publish", help="publish posts to a log folder")
    publish.add_argument("tweets", help="Parquet posts in the tweets schema")
    publish.add_argument("log")
    publish.add_argument("--partitions", type=int, default=8)
    publish.add_argument("--quarantine", default=None)
    table = commands.add_parser("table", help="run a batch job that writes a table")
    table.add_argument("job", choices=TABLE_JOBS)
    for name in ("log", "tweets", "archive", "commits", "output"):
        table.add_argument(f"--{name}")
    table.add_argument("--group", default=None, help="reading job (drain, archive-resume)")
    return parser


def _table(spark, args) -> int:
    def log():
        return spark.read.schema(schemas.RECORDS).parquet(args.log)

    if args.job == "drain":
        written = table_jobs.drain(log(), args.commits, args.output, args.group or "decode-job")
    elif args.job == "rejects":
        written = table_jobs.write_rejects(log(), args.output)
    elif args.job == "quarantine":
        tweets = spark.read.schema(schemas.TWEETS).parquet(args.tweets)
        written = table_jobs.write_quarantine(tweets, args.output)
    elif args.job == "archive-dedupe":
        archive = spark.read.schema(schemas.ARCHIVE).parquet(args.archive)
        written = table_jobs.write_deduped_archive(archive, args.output)
    elif args.job == "archive-merge":
        archive = spark.read.schema(schemas.ARCHIVE).parquet(args.archive)
        written = table_jobs.merge_into_archive(archive, log(), args.output)
    else:
        written = table_jobs.resume_archive(
            log(), args.archive, args.commits, args.group or "archive-job"
        )
    print(f"{args.job}: {written.count()} rows")
    return 0


def _stream(spark, args) -> None:
    common = {
        "interval": args.interval,
        "max_files_per_trigger": args.max_files,
    }
    source, sink, feed = args.source, args.sink, args.feed
    if args.kafka:
        source = log_folder.kafka_records(
            spark.readStream, args.kafka, args.source, max_offsets_per_trigger=args.max_offsets
        )
        if args.job == "filter":
            sink = log_folder.kafka_publisher(args.kafka, args.sink)
        elif args.job == "count":
            feed = log_folder.kafka_publisher(args.kafka, args.feed)
    if args.job == "copy":
        query = jobs.copy_records(spark, source, sink, args.checkpoint, **common)
    elif args.job == "filter":
        query = jobs.filter_job(spark, source, sink, args.checkpoint, args.tag, **common)
    elif args.job == "decode":
        query = jobs.decode_job(
            spark, source, args.fields, args.rejects, args.checkpoint, **common
        )
    elif args.job == "archive":
        if args.store:
            sink = document_store.connector_store(args.store, dict(option.split("=", 1) for option in args.store_option))
        query = jobs.archive_job(spark, source, sink, args.checkpoint, **common)
    elif args.job == "count":
        query = jobs.count_job(
            spark, source, feed, args.state, args.checkpoint,
            size_seconds=args.window, grace_seconds=args.grace, **common,
        )
    else:
        query = jobs.watermark_count_job(
            spark, source, sink, args.checkpoint,
            size_seconds=args.window, delay=args.delay, output_mode=args.mode, **common,
        )
    if args.interval:
        query.awaitTermination()


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, query in sorted(QUERIES.items()):
            print(f"{name:34s} {(query.__doc__ or '').strip().splitlines()[0]}")
        return 0

    spark = build_session(args.master)
    spark.sparkContext.setLogLevel(args.log_level)
    if args.command == "stream":
        _stream(spark, args)
    elif args.command == "table":
        return _table(spark, args)
    elif args.command == "publish":
        tweets = spark.read.schema(schemas.TWEETS).parquet(args.tweets)
        log = table_jobs.publish_posts(tweets, args.log, args.partitions, args.quarantine)
        print(f"log now holds {log.count()} records")
    else:
        df = QUERIES[args.query](spark, args.tables_dir)
        if args.command == "explain":
            df.explain("formatted")
        elif args.output:
            df.write.mode("overwrite").parquet(args.output)
        else:
            df.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
