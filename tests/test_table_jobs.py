"""Batch jobs that write tables: their output, and what a second run does."""

import pytest
from pyspark.sql import functions as F

from chirpflow.operators import archive as archive_ops
from chirpflow.operators import commits as commit_ops
from chirpflow.operators import decode, publish
from chirpflow.operators.positions import one_per_position
from chirpflow.plans import table_jobs
from chirpflow.sources import tables
from tests.compare import spark_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(data_root, request):
    return f"{data_root}/{request.param}"


def test_publish_posts_round_trip(spark, tmp_path, tables_dir):
    tweets = tables.read_tweets(spark, tables_dir)
    log_path, quarantine = str(tmp_path / "log"), str(tmp_path / "quarantine")
    log = table_jobs.publish_posts(tweets, log_path, partitions=4, quarantine_path=quarantine)
    clean = publish.publishable(tweets)
    assert log.count() == clean.count()
    # One key, one partition; offsets dense from 0 in every partition.
    assert log.where(F.col("key").isNotNull()).groupBy("key").agg(
        F.countDistinct("partition").alias("n")).where("n > 1").count() == 0
    dense = log.groupBy("partition").agg(
        F.min("offset").alias("lo"), F.max("offset").alias("hi"), F.count(F.lit(1)).alias("n"))
    assert dense.where("lo <> 0 OR hi <> n - 1").count() == 0
    # Clean posts decode back to their fields.
    docs = decode.valid_documents(log).select(
        F.col("doc.user_id").alias("user_id"), F.col("doc.tweet_text").alias("tweet_text"),
        F.col("doc.hashtags").alias("hashtags"))
    assert spark_rows(docs) == spark_rows(clean.select("user_id", "tweet_text", "hashtags"))
    # Publishing again appends after the existing offsets.
    again = table_jobs.publish_posts(tweets.limit(10), log_path, partitions=4)
    assert again.count() == log.count() + 10
    assert one_per_position(again.select("partition", "offset")).count() == again.count()


def test_quarantine_reasons_are_sorted_and_complete(spark):
    # Posts made up for the test, each with known defects.
    rows = [
        (1, "u1", None, "ok", "kafka"),
        (2, " u2", "2026-03-02 08:00:00", 'say "hi"; bye\n', "kafka"),
        (3, "u3", "2026-03-02 08:00:00", "fine", "kafka"),
        (4, "u4", "2026-03-02 08:00:00", "tab\t", "ka;fka"),
    ]
    df = spark.createDataFrame(rows, "tweet_id BIGINT, user_id STRING, created_at STRING, "
                               "tweet_text STRING, hashtags STRING").withColumn(
        "created_at", F.col("created_at").cast("timestamp"))
    got = {r["tweet_id"]: r["reasons"] for r in publish.quarantine_reasons(df).collect()}
    assert got == {
        1: ["null_field"],
        2: ["line_break", "padding", "quote", "separator"],
        4: ["padding", "separator"],
    }


def test_merge_into_archive_twice_adds_nothing(spark, tmp_path, tables_dir):
    archive = tables.read_archive(spark, tables_dir)
    log = tables.read_log(spark, tables_dir)
    first = table_jobs.merge_into_archive(archive, log, str(tmp_path / "m1"))
    want = archive_ops.merge_archive(archive, decode.valid_documents(log))
    assert first.count() == want.count()
    second = table_jobs.merge_into_archive(first, log, str(tmp_path / "m2"))
    assert second.count() == first.count()


def test_drain_then_drain_again(spark, tmp_path, tables_dir):
    log = tables.read_log(spark, tables_dir)
    commits_path = str(tmp_path / "commits")
    tables.read_commits(spark, tables_dir).write.parquet(commits_path)
    drained = table_jobs.drain(log, commits_path, str(tmp_path / "d1"))
    want = commit_ops.drain_records(log, tables.read_commits(spark, tables_dir), "decode-job")
    assert spark_rows(drained) == spark_rows(want)
    again = table_jobs.drain(log, commits_path, str(tmp_path / "d2"))
    assert again.count() == 0


def test_resume_archive_appends_and_advances(spark, tmp_path, tables_dir):
    log = tables.read_log(spark, tables_dir)
    archive_path, commits_path = str(tmp_path / "archive"), str(tmp_path / "commits")
    tables.read_archive(spark, tables_dir).write.parquet(archive_path)
    tables.read_commits(spark, tables_dir).write.parquet(commits_path)
    before = spark.read.parquet(archive_path).count()
    appended = table_jobs.resume_archive(log, archive_path, commits_path)
    want = archive_ops.resume_archive(
        log, tables.read_archive(spark, tables_dir), tables.read_commits(spark, tables_dir))
    assert appended.count() == want.count() > 0
    assert spark.read.parquet(archive_path).count() == before + appended.count()
    assert table_jobs.resume_archive(log, archive_path, commits_path).count() == 0


def test_dedupe_archive_keeps_one_per_position(spark, tmp_path, tables_dir):
    archive = tables.read_archive(spark, tables_dir)
    out = table_jobs.write_deduped_archive(archive, str(tmp_path / "dedupe"))
    has_position = F.col("partition").isNotNull() & F.col("offset").isNotNull()
    positioned = out.where(has_position)
    assert positioned.select("partition", "offset").distinct().count() == positioned.count()
    assert positioned.count() == archive.where(has_position).select(
        "partition", "offset").distinct().count()
    assert out.where(~has_position).count() == archive.where(~has_position).count()



@pytest.mark.parametrize("rows_per_chunk", [1, 7, 1 << 20])
def test_assign_positions_dense_for_any_chunking(spark, tables_dir, rows_per_chunk):
    encoded = publish.encode_tweets(tables.read_tweets(spark, tables_dir))
    placed = publish.assign_positions(encoded, partitions=3, rows_per_chunk=rows_per_chunk)
    stats = placed.groupBy("partition").agg(
        F.min("offset").alias("lo"), F.max("offset").alias("hi"),
        F.count(F.lit(1)).alias("n"), F.countDistinct("offset").alias("d"))
    assert stats.where("lo <> 0 OR hi <> n - 1 OR d <> n").count() == 0
    assert placed.count() == encoded.count()


def test_write_rejects(spark, tmp_path, tables_dir):
    log = tables.read_log(spark, tables_dir)
    written = table_jobs.write_rejects(log, str(tmp_path / "rejects"))
    assert spark_rows(written) == spark_rows(decode.malformed_records(log))


def test_a_clean_version_of_a_post_is_publishable(spark):
    rows = [(1, "u1", "clean"), (1, "u1", "a; b"), (2, "u2", None)]
    tweets = spark.createDataFrame(rows, "tweet_id long, user_id string, tweet_text string")
    tweets = tweets.selectExpr("*", "timestamp '2026-03-02 08:00:00' created_at", "'kafka' hashtags")
    assert [(r.tweet_id, r.tweet_text) for r in publish.publishable(tweets).collect()] == [(1, "clean")]


def test_drains_advance_past_commits_ahead_of_the_clock(spark, tmp_path):
    commits, output = str(tmp_path / "commits"), str(tmp_path / "out")
    ahead = "SELECT 'decode-job' group_id, 0 `partition`, 2L committed_offset, timestamp '2999-01-01 00:00:00' committed_at"
    spark.sql(ahead).write.parquet(commits)
    log = lambda n: spark.range(n).selectExpr(
        "0 `partition`", "id offset", "timestamp '2026-03-02 08:00:00' record_ts", "'k' key", "'v' value"
    )
    assert [table_jobs.drain(log(n), commits, output).count() for n in (5, 5, 7)] == [3, 0, 2]
    assert sorted(r.offset for r in spark.read.parquet(output).collect()) == [2, 3, 4, 5, 6]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_resume_offsets_reach_the_scan_and_cut_before_parsing(spark, tables_dir):
    log, commits = tables.read_log(spark, tables_dir), tables.read_commits(spark, tables_dir)
    drained = plan_of(commit_ops.drain_records(log, commits))
    assert "GreaterThanOrEqual(offset," in drained
    resumed = plan_of(archive_ops.resume_archive(log, tables.read_archive(spark, tables_dir), commits))
    # Plans print from the result down to the scans.
    assert resumed.index("regexp_extract") < resumed.index("resume_offset#")


def test_waiting_records_of_several_jobs(spark):
    log = spark.createDataFrame(
        [(0, offset, 100 * offset) for offset in (1, 2, 2, 5, 7)] + [(1, 0, 0)], "partition INT, offset BIGINT, ms BIGINT"
    ).select("partition", "offset", F.timestamp_millis("ms").alias("record_ts"))
    commits = spark.createDataFrame(
        [("a", 0, 0), ("b", 0, 2), ("c", 0, 2), ("d", 0, 6), ("e", 0, 8), ("a", 2, 4)],
        "group_id STRING, partition INT, committed_offset BIGINT",
    ).withColumn("committed_at", F.timestamp_seconds(F.lit(0)))
    pending = {(r.group_id, r.partition): r.pending for r in commit_ops.pending_records(log, commits).collect()}
    assert pending == {("a", 0): 4, ("b", 0): 3, ("c", 0): 3, ("d", 0): 1, ("e", 0): 0, ("a", 2): 0}
    lag = {(r.group_id, r.partition): (r.log_end_offset, r.lag_ms) for r in commit_ops.consumer_lag(log, commits).collect()}
    assert lag == {("a", 0): (8, 600), ("b", 0): (8, 500), ("c", 0): (8, 500), ("d", 0): (8, 0),
                   ("e", 0): (8, None), ("a", 2): (None, None)}
