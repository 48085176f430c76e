"""Streaming jobs: stream results equal batch results, across restarts and replays."""

import os
import time

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chirpflow.operators import decode, windows
from chirpflow.operators.positions import one_per_position
from chirpflow.streaming import jobs
from tests.compare import spark_rows


def stage_log(tables_dir, target, files, first=0, last=None, landed=False):
    """Write the log as ``files`` files, each partition's records in offset order.

    File k holds the k-th slice of every partition, or with ``landed`` of the
    rows as they landed, in no order of offsets; files get increasing
    modification times so a file stream reads them in order.  Only files
    ``first`` to ``last - 1`` are written.
    """
    table = pq.read_table(f"{tables_dir}/tweet_log.parquet").to_pandas()
    if landed:
        table["_file"] = np.arange(len(table)) * files // len(table)
    else:
        table = table.sort_values(["partition", "offset"], kind="stable")
        rank = table.groupby("partition").cumcount()
        size = table.groupby("partition")["offset"].transform("count")
        table["_file"] = (rank * files // size).astype(int)
    os.makedirs(target, exist_ok=True)
    last = files if last is None else last
    for k in range(first, last):
        part = table[table["_file"] == k].drop(columns="_file")
        path = os.path.join(target, f"part-{k:04d}.parquet")
        part.to_parquet(path, index=False)
        stamp = time.time() - 1000 + k
        os.utime(path, (stamp, stamp))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(data_root, request):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def full_log(spark, tables_dir):
    return spark.read.parquet(f"{tables_dir}/tweet_log.parquet")


def test_copy_records_resumes_without_loss_or_repeats(spark, tmp_path, tables_dir, full_log):
    source, sink, checkpoint = str(tmp_path / "log"), str(tmp_path / "out"), str(tmp_path / "cp")
    stage_log(tables_dir, source, files=3, last=2)
    jobs.copy_records(spark, source, sink, checkpoint)
    stage_log(tables_dir, source, files=3, first=2)
    jobs.copy_records(spark, source, sink, checkpoint)
    copied = spark.read.parquet(sink)
    assert copied.count() == full_log.count()
    jobs.copy_records(spark, source, sink, checkpoint)
    assert spark.read.parquet(sink).count() == full_log.count()
    assert spark_rows(jobs.read_copied_records(spark, sink)) == spark_rows(
        one_per_position(full_log)
    )


def test_filter_job_forwards_the_batch_result(spark, tmp_path, tables_dir, full_log):
    source = str(tmp_path / "log")
    stage_log(tables_dir, source, files=4)
    sink = str(tmp_path / "filtered")
    jobs.filter_job(spark, source, sink, str(tmp_path / "cp"), max_files_per_trigger=1)
    got = spark.read.parquet(sink).select("partition", "offset", "record_ts", "key", "value")
    assert spark_rows(got) == spark_rows(decode.filter_hashtag(full_log))


def test_decode_job_writes_fields_and_rejects(spark, tmp_path, tables_dir, full_log):
    source = str(tmp_path / "log")
    stage_log(tables_dir, source, files=3)
    fields, rejects, cp = str(tmp_path / "fields"), str(tmp_path / "rejects"), str(tmp_path / "cp")
    jobs.decode_job(spark, source, fields, rejects, cp, max_files_per_trigger=1)
    jobs.decode_job(spark, source, fields, rejects, cp)
    got_fields = spark.read.parquet(fields).select("partition", "offset", "pos", "field", "field_value")
    got_rejects = spark.read.parquet(rejects).select("partition", "offset", "value")
    assert spark_rows(got_fields) == spark_rows(decode.explode_fields(full_log))
    assert spark_rows(got_rejects) == spark_rows(decode.malformed_records(full_log))


def test_archive_job_never_stores_a_position_twice(spark, tmp_path, tables_dir, full_log):
    source, archive = str(tmp_path / "log"), str(tmp_path / "archive")
    stage_log(tables_dir, source, files=3)
    jobs.archive_job(spark, source, archive, str(tmp_path / "cp1"), max_files_per_trigger=1)
    want = spark_rows(decode.valid_documents(full_log))
    assert spark_rows(jobs.read_archive_folder(spark, archive)) == want
    # A second job over the same log (a replay from the start) adds nothing.
    jobs.archive_job(spark, source, archive, str(tmp_path / "cp2"))
    assert spark_rows(jobs.read_archive_folder(spark, archive)) == want


def test_archive_job_hands_each_document_to_a_store_once(spark, tmp_path, tables_dir, full_log):
    source, stored = str(tmp_path / "log"), str(tmp_path / "stored")

    def store(docs, batch_id):
        docs.write.mode("append").parquet(stored)

    stage_log(tables_dir, source, files=3)
    jobs.archive_job(spark, source, store, str(tmp_path / "cp"), max_files_per_trigger=1)
    assert spark_rows(spark.read.parquet(stored)) == spark_rows(decode.valid_documents(full_log))


def _last_updates(spark, state):
    updates = jobs.read_window_updates(spark, state)
    return updates.groupBy("user_id", "window_start").agg(
        F.max_by("tweet_count", "batch_id").alias("tweet_count")
    )


def test_count_job_matches_the_batch_rule_across_batches_and_restarts(
    spark, tmp_path, tables_dir, full_log
):
    source = str(tmp_path / "log")
    feed, state, cp = str(tmp_path / "feed"), str(tmp_path / "state"), str(tmp_path / "cp")
    stage_log(tables_dir, source, files=5, last=3)
    jobs.count_job(spark, source, feed, state, cp, max_files_per_trigger=1)
    stage_log(tables_dir, source, files=5, first=3)
    jobs.count_job(spark, source, feed, state, cp, max_files_per_trigger=1)
    want = windows.admitted_window_counts(full_log).select("user_id", "window_start", "tweet_count")
    assert spark_rows(_last_updates(spark, state)) == spark_rows(want)


def test_count_feed_carries_the_updates_without_window(spark, tmp_path, tables_dir):
    source = str(tmp_path / "log")
    feed, state, cp = str(tmp_path / "feed"), str(tmp_path / "state"), str(tmp_path / "cp")
    stage_log(tables_dir, source, files=2)
    jobs.count_job(spark, source, feed, state, cp, max_files_per_trigger=1)
    published = jobs.read_count_updates(spark, feed)
    assert published.columns == ["batch_id", "user_id", "tweet_count"]
    updates = jobs.read_window_updates(spark, state).select("batch_id", "user_id", "tweet_count")
    assert spark_rows(published) == spark_rows(updates)


def test_watermark_job_on_one_batch_counts_everything(spark, tmp_path, tables_dir, full_log):
    sink = str(tmp_path / "updates")
    jobs.watermark_count_job(
        spark, f"{tables_dir}/tweet_log.parquet", sink, str(tmp_path / "cp"), delay="1 hour"
    )
    got = jobs.latest_window_counts(spark, sink)
    assert spark_rows(got.select("user_id", "window_start", "window_end", "tweet_count")) == spark_rows(
        windows.window_counts(full_log)
    )


def test_filter_job_resumes_after_a_stop(spark, tmp_path, tables_dir, full_log):
    source, sink, cp = str(tmp_path / "log"), str(tmp_path / "filtered"), str(tmp_path / "cp")
    stage_log(tables_dir, source, files=4, last=2)
    jobs.filter_job(spark, source, sink, cp)
    stage_log(tables_dir, source, files=4, first=2)
    jobs.filter_job(spark, source, sink, cp)
    jobs.filter_job(spark, source, sink, cp)
    got = spark.read.parquet(sink).select("partition", "offset", "record_ts", "key", "value")
    assert spark_rows(got) == spark_rows(decode.filter_hashtag(full_log))


def test_jobs_accept_a_streaming_dataframe(spark, tmp_path, tables_dir, full_log):
    from chirpflow.sources.log_folder import read_log_stream

    source = str(tmp_path / "log")
    stage_log(tables_dir, source, files=2)
    stream = read_log_stream(spark, source)
    sink = str(tmp_path / "fields")
    jobs.decode_job(spark, stream, sink, str(tmp_path / "rejects"), str(tmp_path / "cp"))
    got = spark.read.parquet(sink).select("partition", "offset", "pos", "field", "field_value")
    assert spark_rows(got) == spark_rows(decode.explode_fields(full_log))


def test_stream_from_a_folder_that_is_still_empty(spark, tmp_path, tables_dir, full_log):
    source, sink, cp = str(tmp_path / "log"), str(tmp_path / "out"), str(tmp_path / "cp")
    os.makedirs(source)
    jobs.copy_records(spark, source, sink, cp)
    stage_log(tables_dir, source, files=1)
    jobs.copy_records(spark, source, sink, cp)
    assert spark.read.parquet(sink).count() == full_log.count()


def test_registered_count_feed_equals_the_batch_counts(spark, tables_dir, full_log):
    from chirpflow.plans import streams

    feed = streams.publish_count_feed(spark, tables_dir)
    want = windows.admitted_window_counts(full_log).select("user_id", "tweet_count")
    assert spark_rows(feed) == spark_rows(want)


def test_watermark_job_across_batches_with_a_long_delay(spark, tmp_path, tables_dir, full_log):
    source, sink = str(tmp_path / "log"), str(tmp_path / "updates")
    stage_log(tables_dir, source, files=4)
    jobs.watermark_count_job(
        spark, source, sink, str(tmp_path / "cp"), delay="1 day", max_files_per_trigger=1
    )
    got = jobs.latest_window_counts(spark, sink).select(
        "user_id", "window_start", "window_end", "tweet_count")
    assert spark_rows(got) == spark_rows(windows.window_counts(full_log))


def test_watermark_job_with_no_delay_drops_only_late_windows(spark, tmp_path, tables_dir, full_log):
    source, sink = str(tmp_path / "log"), str(tmp_path / "updates")
    stage_log(tables_dir, source, files=4)
    jobs.watermark_count_job(spark, source, sink, str(tmp_path / "cp"), max_files_per_trigger=1)
    got = {(r["user_id"], r["window_start"]): r["tweet_count"]
           for r in jobs.latest_window_counts(spark, sink).collect()}
    everything = {(r["user_id"], r["window_start"]): r["tweet_count"]
                  for r in windows.window_counts(full_log).collect()}
    assert set(got) <= set(everything)
    assert all(got[k] <= everything[k] for k in got)


# Records of one partition around a 30-second boundary, made up for the test:
# (offset, file, user, milliseconds after 2024-01-01T00:00:00Z).
BOUNDARY_FILES = [
    (0, 0, "a", 1000), (1, 0, "a", 29999), (2, 0, "b", 10000), (3, 1, "b", 30000),
    (4, 2, "a", 5000), (5, 3, "a", 6000), (6, 4, "b", 59000), (7, 4, "b", 31000),
]
BOUNDARY_COUNTS = {("a", 0): 2, ("b", 0): 1, ("b", 30): 3}


def _stage_boundary(target, files, records=BOUNDARY_FILES):
    import pandas as pd

    epoch = pd.Timestamp("2024-01-01", tz="UTC")
    os.makedirs(target, exist_ok=True)
    for k in files:
        rows = [r for r in records if r[1] == k]
        frame = pd.DataFrame({
            "partition": pd.Series([0] * len(rows), dtype="int32"),
            "offset": pd.Series([r[0] for r in rows], dtype="int64"),
            "record_ts": [epoch + pd.Timedelta(milliseconds=r[3]) for r in rows],
            "key": [r[2] for r in rows],
            "value": ['{"message":"user_id=%s; tweet_text=x"}' % r[2] for r in rows],
        })
        path = os.path.join(target, f"part-{k:04d}.parquet")
        frame.to_parquet(path, index=False, coerce_timestamps="us")
        stamp = time.time() - 1000 + k
        os.utime(path, (stamp, stamp))


@pytest.mark.parametrize("files_per_trigger", [1, 2, None])
def test_count_job_gives_the_same_counts_under_every_batching(spark, tmp_path, files_per_trigger):
    import datetime as dt

    source = str(tmp_path / "log")
    feed, state, cp = str(tmp_path / "feed"), str(tmp_path / "state"), str(tmp_path / "cp")
    _stage_boundary(source, range(3))
    jobs.count_job(spark, source, feed, state, cp, max_files_per_trigger=files_per_trigger)
    _stage_boundary(source, range(3, 5))
    jobs.count_job(spark, source, feed, state, cp, max_files_per_trigger=files_per_trigger)
    epoch = dt.datetime(2024, 1, 1)
    got = {
        (r["user_id"], int((r["window_start"] - epoch).total_seconds())): r["tweet_count"]
        for r in _last_updates(spark, state).collect()
    }
    assert got == BOUNDARY_COUNTS


def test_count_job_hands_updates_to_a_publish_function(spark, tmp_path, tables_dir, full_log):
    source = str(tmp_path / "log")
    stage_log(tables_dir, source, files=2)
    published = str(tmp_path / "published")

    def publish(rows, batch_id):
        rows.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(published)

    jobs.count_job(spark, source, publish, str(tmp_path / "state"), str(tmp_path / "cp"),
                   max_files_per_trigger=1)
    got = spark.read.parquet(published)
    assert got.columns[:2] == ["key", "value"]
    assert got.count() == jobs.read_window_updates(spark, str(tmp_path / "state")).count()


def test_watermark_job_in_append_mode_emits_closed_windows_once(spark, tmp_path, tables_dir, full_log):
    source, sink = str(tmp_path / "log"), str(tmp_path / "final")
    stage_log(tables_dir, source, files=4)
    jobs.watermark_count_job(spark, source, sink, str(tmp_path / "cp"), delay="1 minute",
                             output_mode="append", max_files_per_trigger=1)
    final = spark.read.parquet(sink)
    assert final.groupBy("user_id", "window_start").count().where("count > 1").count() == 0
    newest = full_log.agg(F.max("record_ts")).first()[0]
    assert final.where(F.col("window_end") > newest).count() == 0
    everything = {(r["user_id"], r["window_start"]): r["tweet_count"]
                  for r in windows.window_counts(full_log).collect()}
    for r in final.collect():
        assert r["tweet_count"] <= everything[(r["user_id"], r["window_start"])]


def test_watermark_job_differs_from_the_per_record_rule(spark, tmp_path):
    import datetime as dt

    source, sink = str(tmp_path / "log"), str(tmp_path / "updates")
    _stage_boundary(source, range(5))
    jobs.watermark_count_job(spark, source, sink, str(tmp_path / "cp"))
    epoch = dt.datetime(2024, 1, 1)
    got = {
        (r["user_id"], int((r["window_start"] - epoch).total_seconds())): r["tweet_count"]
        for r in jobs.latest_window_counts(spark, sink).collect()
    }
    # With every file in one micro-batch the watermark has not moved yet, so
    # the two records that arrive after window 0 closed are counted too; the
    # per-record rule drops them under every batching.
    assert got == {("a", 0): 4, ("b", 0): 1, ("b", 30): 3}
    assert got[("a", 0)] > BOUNDARY_COUNTS[("a", 0)]


def test_watermark_drops_only_records_behind_the_delay(spark, tmp_path):
    import datetime as dt

    source, sink = str(tmp_path / "log"), str(tmp_path / "updates")
    # Made up for the test.  The first file moves the watermark to 120 s, which
    # Spark holds late records against from the batch after the next on.
    records = [
        (0, 0, "a", 10_000), (1, 0, "b", 180_000),
        (2, 1, "b", 181_000),
        (3, 2, "a", 20_000),  # behind the delay
        (4, 2, "a", 125_000),
    ]
    _stage_boundary(source, range(3), records)
    jobs.watermark_count_job(
        spark, source, sink, str(tmp_path / "cp"), delay="1 minute", max_files_per_trigger=1
    )
    epoch = dt.datetime(2024, 1, 1)
    got = {
        (r["user_id"], int((r["window_start"] - epoch).total_seconds())): r["tweet_count"]
        for r in jobs.latest_window_counts(spark, sink).collect()
    }
    assert got == {("a", 0): 1, ("a", 120): 1, ("b", 180): 2}


def test_jobs_lose_nothing_that_lands_out_of_order(spark, tmp_path, tables_dir, full_log):
    source = str(tmp_path / "log")
    path = lambda name: str(tmp_path / name)
    for first, last in ((0, 2), (2, 4)):  # with a stop in between
        stage_log(tables_dir, source, 4, first, last, landed=True)
        jobs.filter_job(spark, source, path("filtered"), path("cp1"), max_files_per_trigger=1)
        jobs.decode_job(spark, source, path("fields"), path("rejects"), path("cp2"), max_files_per_trigger=1)
        jobs.count_job(spark, source, path("feed"), path("counts"), path("cp3"), max_files_per_trigger=1)
    filtered = spark.read.parquet(path("filtered")).select(*full_log.columns)
    assert spark_rows(filtered) == spark_rows(decode.filter_hashtag(full_log))
    fields = spark.read.parquet(path("fields")).select("partition", "offset", "pos", "field", "field_value")
    assert spark_rows(fields) == spark_rows(decode.explode_fields(full_log))
    rejects = spark.read.parquet(path("rejects")).select("partition", "offset", "value")
    assert spark_rows(rejects) == spark_rows(decode.malformed_records(full_log))
    counts = _last_updates(spark, path("counts")).where("tweet_count > 0")
    want = windows.admitted_window_counts(full_log).select("user_id", "window_start", "tweet_count")
    assert spark_rows(counts) == spark_rows(want)
