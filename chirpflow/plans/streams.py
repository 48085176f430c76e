"""Streaming runs, each read back as a table once all waiting input is done."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.functions import codec
from chirpflow.plans.sql_common import LOG_CTE
from chirpflow.session import scratch_path
from chirpflow.sources import document_store
from chirpflow.sources.tables import table_path
from chirpflow.streaming import jobs


def read_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed log scanned as a stream into a new folder, read back."""
    out = scratch_path(spark, "read_records")
    jobs.copy_records(
        spark, table_path(tables_dir, "tweet_log"), f"{out}/records", f"{out}/checkpoint"
    )
    return jobs.read_copied_records(spark, f"{out}/records")


def publish_count_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The count job run over the log stream; its published updates, decoded."""
    out = scratch_path(spark, "publish_count_feed")
    jobs.count_job(
        spark,
        table_path(tables_dir, "tweet_log"),
        f"{out}/feed",
        f"{out}/state",
        f"{out}/checkpoint",
    )
    return jobs.read_count_updates(spark, f"{out}/feed").select("user_id", "tweet_count")


# Watermark delay of the registered watermark run: records up to two minutes
# behind the newest record time are still counted.
WATERMARK_DELAY = "2 minutes"
# Log files of one micro-batch.  The watermark moves between micro-batches, so
# this also bounds the positions and windows kept as state.
FILES_PER_BATCH = 64


def stream_window_counts_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watermark-driven windowed counts over the log stream; last value per window."""
    out = scratch_path(spark, "stream_window_counts_watermark")
    jobs.watermark_count_job(
        spark,
        table_path(tables_dir, "tweet_log"),
        f"{out}/updates",
        f"{out}/checkpoint",
        delay=WATERMARK_DELAY,
        max_files_per_trigger=FILES_PER_BATCH,
    )
    return jobs.latest_window_counts(spark, f"{out}/updates")


def store_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid post delivered to a document store by the archive job; what the store holds."""
    out = scratch_path(spark, "store_documents")
    store = document_store.folder_store(f"{out}/store")
    jobs.archive_job(spark, table_path(tables_dir, "tweet_log"), store, f"{out}/checkpoint")
    return document_store.read_stored(spark, f"{out}/store")


FILTERED_TOPIC, COUNT_TOPIC = "tweets-kafka-filtered", "tweet-counts-output"


def run_topic_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The filter job and the count job side by side on one log; what each output topic holds.

    Both read from the earliest record on and keep positions of their own.  The
    count topic is reduced to the last update of each window.
    """
    out, source = scratch_path(spark, "topic_jobs"), table_path(tables_dir, "tweet_log")
    started = [
        jobs.filter_job(spark, source, f"{out}/filtered", f"{out}/filter-checkpoint", wait=False),
        jobs.count_job(spark, source, f"{out}/feed", f"{out}/counts", f"{out}/count-checkpoint", wait=False),
    ]
    for query in started:
        query.awaitTermination()
    filtered = spark.read.parquet(f"{out}/filtered").select("key", F.hex("value").alias("value_hex"))
    last = jobs.read_window_updates(spark, f"{out}/counts").groupBy("user_id", "window_start").agg(
        F.max_by("tweet_count", jobs.BATCH_COLUMN).alias("tweet_count")
    )
    counts = last.where("tweet_count > 0").select(F.col("user_id").alias("key"), codec.long_to_hex("tweet_count").alias("value_hex"))
    topic = lambda rows, name: rows.select(F.lit(name).alias("topic"), "key", "value_hex")
    return topic(filtered, FILTERED_TOPIC).unionByName(topic(counts, COUNT_TOPIC))


READ_RECORDS_SQL = """
SELECT DISTINCT "partition", "offset", record_ts, "key", "value" FROM tweet_log
"""

STORE_DOCUMENTS_SQL = LOG_CTE + """
SELECT "partition", "offset", list_transform(
    list_filter(kv, lambda x, i: NOT list_contains(list_transform(kv[:i - 1], lambda y: y.name), x.name)),
    lambda x: {'name': x.name, 'value': list_filter(kv, lambda y: y.name = x.name)[-1].value}) AS doc
FROM documented WHERE valid
"""

RUN_TOPIC_JOBS_SQL = LOG_CTE + """
SELECT 'tweets-kafka-filtered' AS topic, "key", hex(encode("value")) AS value_hex
FROM parsed WHERE contains(message, 'hashtags=kafka')
UNION ALL
SELECT 'tweet-counts-output', user_id, lpad(upper(hex(count(*))), 16, '0')
FROM timed WHERE NOT late GROUP BY user_id, window_start
"""
