"""Windowed counts under the per-record no-grace lateness rule.

A record is late when its window ended at or before the greatest record
time at lower offsets of its log partition; late records are not counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.functions import codec
from chirpflow.operators import windows
from chirpflow.plans.sql_common import LOG_CTE
from chirpflow.sources.tables import read_log, read_table

# Grace period of window_counts_with_grace, in seconds.
DEFAULT_GRACE_SECONDS = 60


def admitted_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that arrive while their 30-second window is still open."""
    return windows.admitted_records(read_log(spark, tables_dir)).select(
        "partition", "offset", "record_ts", "user_id", "window_start"
    )


def late_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records dropped as late, with the stream time that closed their window."""
    return windows.late_records(read_log(spark, tables_dir))


def running_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The running count of each (user, window) after every admitted record."""
    return windows.running_counts(windows.admitted_records(read_log(spark, tables_dir)))


def count_posts_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per counting key and window, late records dropped."""
    return windows.admitted_window_counts(read_log(spark, tables_dir))


def final_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One final count per key and closed window; windows still open are left out."""
    log = read_log(spark, tables_dir)
    return windows.closed_windows(windows.admitted_window_counts(log), log)


def window_counts_with_grace(
    spark: SparkSession, tables_dir: str, grace_seconds: int = DEFAULT_GRACE_SECONDS
) -> DataFrame:
    """Posts per counting key and window, admitting records within a grace period."""
    return windows.admitted_window_counts(read_log(spark, tables_dir), grace_seconds=grace_seconds)


def encode_final_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admitted window counts as count-topic keys and 8-byte hex values."""
    counts = windows.admitted_window_counts(read_log(spark, tables_dir))
    return counts.select(
        F.col("user_id").alias("key"),
        "window_start",
        codec.long_to_hex("tweet_count").alias("value_hex"),
    )


def health_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition and UTC hour: records, rejects, filter passes, late records."""
    return windows.health_per_hour(read_log(spark, tables_dir))


def late_rate_per_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition: how many records arrive too late, and how late."""
    return windows.late_rate_per_partition(read_log(spark, tables_dir))


def late_drops_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per counting key and window, how many records the lateness rule dropped."""
    return windows.late_drops_per_window(read_log(spark, tables_dir))


def exact_vs_watermark_counts(spark: SparkSession, tables_dir: str, delay_seconds: int = 60) -> DataFrame:
    """Windowed counts under the per-record rule beside those under a global watermark."""
    landings = read_table(spark, tables_dir, "log_landings")
    return windows.exact_and_watermark_counts(read_log(spark, tables_dir), landings, delay_seconds)


ADMITTED_RECORDS_SQL = LOG_CTE + """
SELECT "partition", "offset", record_ts, user_id, window_start FROM timed WHERE NOT late
"""

LATE_RECORDS_SQL = LOG_CTE + """
SELECT "partition", "offset", record_ts, window_end, stream_time FROM timed WHERE late
"""

RUNNING_COUNTS_SQL = LOG_CTE + """
SELECT "partition", "offset", user_id, window_start,
       count(*) OVER (PARTITION BY user_id, window_start ORDER BY "partition", "offset"
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_count
FROM timed WHERE NOT late
"""

COUNT_POSTS_PER_WINDOW_SQL = LOG_CTE + """
SELECT user_id, window_start, window_end, count(*) AS tweet_count
FROM timed WHERE NOT late GROUP BY ALL
"""

FINAL_WINDOW_COUNTS_SQL = LOG_CTE + """
SELECT user_id, window_start, window_end, count(*) AS tweet_count
FROM timed WHERE NOT late GROUP BY ALL
HAVING window_end <= (SELECT max(record_ts) FROM records)
"""

WINDOW_COUNTS_WITH_GRACE_SQL = LOG_CTE + """
SELECT user_id, window_start, window_end, count(*) AS tweet_count
FROM timed
WHERE NOT coalesce(window_end + INTERVAL 60 SECOND <= stream_time, false)
GROUP BY ALL
"""

ENCODE_FINAL_COUNTS_SQL = LOG_CTE + """
SELECT user_id AS "key", window_start, lpad(upper(hex(count(*))), 16, '0') AS value_hex
FROM timed WHERE NOT late GROUP BY user_id, window_start
"""

HEALTH_PER_HOUR_SQL = LOG_CTE + """
SELECT "partition", to_timestamp((epoch_ms(record_ts) // 3600000) * 3600) AS hour_start,
       count(*) AS n_records,
       count(*) FILTER (WHERE message IS NULL) AS n_rejects,
       count(*) FILTER (WHERE message IS NOT NULL AND contains(message, 'hashtags=kafka')) AS n_kept,
       count(*) FILTER (WHERE late) AS n_late
FROM timed GROUP BY ALL
"""

LATE_RATE_PER_PARTITION_SQL = LOG_CTE + """
SELECT "partition", count(*) AS n_records, count(*) FILTER (WHERE late) AS n_late,
       max((epoch_us(stream_time) - epoch_us(record_ts)) // 1000) FILTER (WHERE late)
         AS max_lateness_ms
FROM timed GROUP BY "partition"
"""

LATE_DROPS_PER_WINDOW_SQL = LOG_CTE + """
SELECT user_id, window_start, window_end, count(*) AS n_late FROM timed WHERE late GROUP BY ALL
"""

EXACT_VS_WATERMARK_COUNTS_SQL = LOG_CTE + """
, landed AS (
  SELECT t.*, l.landing FROM timed t LEFT JOIN (
    SELECT "partition", "offset", min(landing_seq) AS landing FROM log_landings GROUP BY ALL) l
  ON l."partition" = t."partition" AND l."offset" = t."offset"
), marked AS (
  SELECT *, max(record_ts) FILTER (WHERE landing IS NOT NULL) OVER (
    ORDER BY landing NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
  FROM landed
)
SELECT user_id, window_start, count(*) FILTER (WHERE NOT late) AS exact_count,
  count(*) FILTER (WHERE landing IS NULL OR clock IS NULL OR window_end + INTERVAL 60 SECOND > clock) AS watermark_count
FROM marked GROUP BY ALL
"""
