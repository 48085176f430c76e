"""Queries over the reading jobs' committed positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chirpflow.operators import commits as commit_ops
from chirpflow.plans.sql_common import LATEST_COMMITS_CTE
from chirpflow.sources.tables import read_commits, read_log


def resume_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reading job and partition, where a restarted job continues."""
    return commit_ops.latest_commits(read_commits(spark, tables_dir))


def offset_resets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits that moved a reading job backwards in a partition."""
    return commit_ops.offset_resets(read_commits(spark, tables_dir))


def drain_records(spark: SparkSession, tables_dir: str, group: str = "decode-job") -> DataFrame:
    """Records waiting for one reading job, from its committed positions on."""
    return commit_ops.drain_records(
        read_log(spark, tables_dir), read_commits(spark, tables_dir), group
    )


def pending_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading job's backlog per partition."""
    return commit_ops.pending_records(read_log(spark, tables_dir), read_commits(spark, tables_dir))


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reading job and partition: offsets and time the job trails the log by."""
    return commit_ops.consumer_lag(read_log(spark, tables_dir), read_commits(spark, tables_dir))


RESUME_POSITIONS_SQL = "WITH " + LATEST_COMMITS_CTE + """
SELECT group_id, "partition", committed_offset, committed_at FROM latest
"""

OFFSET_RESETS_SQL = """
SELECT group_id, "partition", committed_at, committed_offset, previous_offset FROM (
  SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, "partition"
                                        ORDER BY committed_at, committed_offset) AS previous_offset
  FROM (SELECT DISTINCT * FROM consumer_offsets))
WHERE committed_offset < previous_offset
"""

DRAIN_RECORDS_SQL = "WITH " + LATEST_COMMITS_CTE + """
SELECT DISTINCT r."partition", r."offset", r.record_ts, r."key", r."value"
FROM tweet_log r
LEFT JOIN latest l ON l.group_id = 'decode-job' AND l."partition" = r."partition"
WHERE l.committed_offset IS NULL OR r."offset" >= l.committed_offset
"""

PENDING_RECORDS_SQL = "WITH " + LATEST_COMMITS_CTE + """
, positions AS (SELECT DISTINCT "partition", "offset" FROM tweet_log)
SELECT l.group_id, l."partition", l.committed_offset,
       (SELECT count(*) FROM positions p
        WHERE p."partition" = l."partition" AND p."offset" >= l.committed_offset) AS pending
FROM latest l
"""

CONSUMER_LAG_SQL = "WITH " + LATEST_COMMITS_CTE + """
, positions AS (SELECT DISTINCT "partition", "offset", record_ts FROM tweet_log)
, ends AS (SELECT "partition", max("offset") + 1 AS log_end_offset, max(record_ts) AS newest
           FROM positions GROUP BY "partition")
, waiting AS (
  SELECT l.group_id, l."partition", count(*) AS pending, min(p.record_ts) AS oldest
  FROM latest l JOIN positions p
    ON p."partition" = l."partition" AND p."offset" >= l.committed_offset
  GROUP BY ALL)
SELECT l.group_id, l."partition", l.committed_offset, e.log_end_offset,
       coalesce(w.pending, 0) AS pending,
       (epoch_us(e.newest) - epoch_us(w.oldest)) // 1000 AS lag_ms
FROM latest l
LEFT JOIN waiting w ON w.group_id = l.group_id AND w."partition" = l."partition"
LEFT JOIN ends e ON e."partition" = l."partition"
"""
