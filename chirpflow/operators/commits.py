"""Committed positions of the reading jobs.

A reading job resumes a log partition from the offset of its latest commit
(greatest ``committed_at``, then greatest offset).  The table of latest
commits has one row per job and partition, so its size is bounded by
jobs x partitions, independent of log volume; it is broadcast after
checking that bound, and the log side is never shuffled to meet it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from chirpflow.operators.positions import one_per_position

# Largest latest-commit table that is broadcast to the log side.
BROADCAST_MAX_ROWS = 1_000_000

# Default bucket of the two-level previous-commit lookup: one day.
RESET_BUCKET_SECONDS = 86_400


def latest_commits(commits: DataFrame, group: str | None = None) -> DataFrame:
    """``group_id, partition, committed_offset, committed_at`` of the latest commit."""
    rows = commits if group is None else commits.where(F.col("group_id") == F.lit(group))
    order = Window.partitionBy("group_id", "partition").orderBy(
        F.col("committed_at").desc(), F.col("committed_offset").desc()
    )
    return (
        rows.withColumn("_rank", F.row_number().over(order))
        .where(F.col("_rank") == 1)
        .select("group_id", "partition", "committed_offset", "committed_at")
    )


def _resume_offsets(commits: DataFrame, group: str) -> tuple[DataFrame, Row]:
    """``partition, resume_offset`` of a reading job, and the range of both columns.

    The table is broadcast if it has at most ``BROADCAST_MAX_ROWS`` rows.
    """
    latest = latest_commits(commits, group).select("partition", F.col("committed_offset").alias("resume_offset"))
    bounds = latest.agg(
        F.count("*").alias("rows"),
        F.min("resume_offset").alias("lowest"),
        F.max("resume_offset").alias("highest"),
        F.collect_set("partition").alias("partitions"),
    ).first()
    return (F.broadcast(latest) if bounds.rows <= BROADCAST_MAX_ROWS else latest), bounds


def at_or_after_resume(rows: DataFrame, commits: DataFrame, group: str) -> DataFrame:
    """Rows at or after the job's resume offset; uncommitted partitions fully.

    Given the log as it was read, the scan skips files and row groups that
    lie below every resume offset.
    """
    resume, bounds = _resume_offsets(commits, group)
    if not bounds.rows:
        return rows
    uncommitted = F.col("partition").isNull() | ~F.col("partition").isin(bounds.partitions)
    joined = rows.where((F.col("offset") >= bounds.lowest) | uncommitted).join(resume, "partition", "left")
    keep = F.col("resume_offset").isNull() | (F.col("offset") >= F.col("resume_offset"))
    return joined.where(keep).select(*rows.columns)


def before_resume(rows: DataFrame, commits: DataFrame, group: str) -> DataFrame:
    """Rows the job already passed: below its resume offset in the partition."""
    resume, bounds = _resume_offsets(commits, group)
    joined = rows.where(F.col("offset") < F.lit(bounds.highest)).join(resume, "partition")
    return joined.where(F.col("offset") < F.col("resume_offset")).select(*rows.columns)


def _waiting(positions: DataFrame, latest: DataFrame) -> DataFrame:
    """Per partition and committed offset: records from there on, and their earliest time.

    The commits cut a partition into ranges.  Each record is counted in its
    range only, however many jobs wait for it; ranges are then added up from
    the end of the log.
    """
    commits = latest.select("partition", "committed_offset").distinct()
    cuts = commits.groupBy("partition").agg(F.collect_set("committed_offset").alias("cuts"))
    if latest.count() <= BROADCAST_MAX_ROWS:
        cuts = F.broadcast(cuts)
    cut = F.array_max(F.filter("cuts", lambda offset: offset <= F.col("offset")))
    ranges = (
        positions.join(cuts, "partition")
        .groupBy("partition", cut.alias("committed_offset"))
        .agg(F.count("*").alias("records"), F.min("record_ts").alias("earliest"))
    )
    to_end = Window.partitionBy("partition").orderBy(F.desc("committed_offset")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return commits.join(ranges, ["partition", "committed_offset"], "left").select(
        "partition",
        "committed_offset",
        F.coalesce(F.sum("records").over(to_end), F.lit(0)).alias("pending"),
        F.min("earliest").over(to_end).alias("oldest_waiting"),
    )


def pending_records(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Records per job and partition at or after the latest commit (may be 0)."""
    latest = latest_commits(commits)
    positions = one_per_position(log.select("partition", "offset", "record_ts"))
    return latest.join(_waiting(positions, latest), ["partition", "committed_offset"]).select(
        "group_id", "partition", "committed_offset", "pending"
    )


def consumer_lag(log: DataFrame, commits: DataFrame) -> DataFrame:
    """How far each reading job trails the log, per partition.

    For the latest commit of every job and partition: the log end offset
    (one past the greatest offset), the records at or after the commit, and
    ``lag_ms``, the newest record time of the partition minus the earliest
    record time among the waiting records (null when nothing waits).
    """
    latest = latest_commits(commits)
    positions = one_per_position(log.select("partition", "offset", "record_ts"))
    ends = positions.groupBy("partition").agg(
        (F.max("offset") + 1).alias("log_end_offset"), F.max("record_ts").alias("newest")
    )
    lag_ms = F.floor((F.unix_micros("newest") - F.unix_micros("oldest_waiting")) / F.lit(1000)).cast("bigint")
    return (
        latest.join(_waiting(positions, latest), ["partition", "committed_offset"])
        .join(ends, "partition", "left")
        .select("group_id", "partition", "committed_offset", "log_end_offset", "pending", lag_ms.alias("lag_ms"))
    )


def offset_resets(commits: DataFrame, bucket_seconds: int = RESET_BUCKET_SECONDS) -> DataFrame:
    """Commits whose offset is below that of the commit just before them.

    Commits are ordered by time then offset within each job and partition.
    A job's history grows without bound, so the previous commit is found in
    two levels: inside a time bucket with a window, and for a bucket's first
    commit from the last commit of the previous non-empty bucket, taken from
    a table with one row per bucket.
    """
    rows = commits.distinct().withColumn(
        "_bucket", F.expr(f"unix_seconds(committed_at) div {int(bucket_seconds)}")
    )
    key = ["group_id", "partition"]
    in_bucket = Window.partitionBy(*key, "_bucket").orderBy("committed_at", "committed_offset")
    with_prev = rows.withColumn("_prev", F.lag("committed_offset").over(in_bucket))

    bucket_last = rows.groupBy(*key, "_bucket").agg(
        F.max(F.struct("committed_at", "committed_offset")).alias("_last")
    )
    across = Window.partitionBy(*key).orderBy("_bucket")
    carried = bucket_last.select(
        *key,
        "_bucket",
        F.lag(F.col("_last.committed_offset")).over(across).alias("_prev_bucket"),
    )
    joined = with_prev.join(carried, [*key, "_bucket"], "inner")
    previous = F.coalesce(F.col("_prev"), F.col("_prev_bucket"))
    return joined.where(F.col("committed_offset") < previous).select(
        "group_id",
        "partition",
        "committed_at",
        "committed_offset",
        previous.alias("previous_offset"),
    )


def drain_records(log: DataFrame, commits: DataFrame, group: str = "decode-job") -> DataFrame:
    """Records waiting for ``group``: at or after its resume offsets."""
    return one_per_position(at_or_after_resume(log, commits, group))


def next_commits(drained: DataFrame, group: str, commits: DataFrame) -> DataFrame:
    """Commits a drain makes: per partition, the offset after the last read.

    They are later than all of ``commits``, even if those lie ahead of the clock.
    """
    last = commits.where(F.col("group_id") == group).groupBy("partition").agg(F.max("committed_at").alias("last"))
    after = F.col("last") + F.expr("INTERVAL 1 MILLISECOND")
    read = drained.groupBy("partition").agg((F.max("offset") + 1).alias("committed_offset"))
    return read.join(last, "partition", "left").select(
        F.lit(group).alias("group_id"),
        "partition",
        "committed_offset",
        F.greatest(F.current_timestamp(), after).alias("committed_at"),
    )
