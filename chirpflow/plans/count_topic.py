"""Queries over the count topic as landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chirpflow.operators import count_feed, windows
from chirpflow.plans.sql_common import LOG_CTE
from chirpflow.sources.tables import read_count_topic, read_log


def read_count_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The count topic as user keys and decoded signed 64-bit counts."""
    return count_feed.read_count_feed(read_count_topic(spark, tables_dir))


def latest_count_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recent valid count published for each key."""
    return count_feed.latest_count_per_key(read_count_topic(spark, tables_dir))


def count_feed_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count records a reader cannot use, with the reason."""
    return count_feed.count_feed_rejects(read_count_topic(spark, tables_dir))


def audit_count_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts that the feed lost, repeated or never should have published."""
    counts = windows.admitted_window_counts(read_log(spark, tables_dir))
    return count_feed.audit_counts(counts, read_count_topic(spark, tables_dir))


# Signed big-endian reading of an 8-byte value, for the statements below.
_SIGNED_COUNT = """
CASE WHEN octet_length("value") = 8 THEN CAST(
  CASE WHEN CAST('0x' || hex("value") AS UBIGINT) >= 9223372036854775808
       THEN CAST(CAST('0x' || hex("value") AS UBIGINT) AS HUGEINT) - 18446744073709551616
       ELSE CAST(CAST('0x' || hex("value") AS UBIGINT) AS HUGEINT) END AS BIGINT) END
"""

READ_COUNT_FEED_SQL = f"""
SELECT DISTINCT "partition", "offset", record_ts, "key" AS user_id, {_SIGNED_COUNT} AS tweet_count
FROM count_updates
"""

LATEST_COUNT_PER_KEY_SQL = f"""
WITH counts AS (
  SELECT DISTINCT "partition", "offset", record_ts, "key" AS user_id, {_SIGNED_COUNT} AS tweet_count
  FROM count_updates
)
SELECT user_id, tweet_count, record_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id
                               ORDER BY record_ts DESC, "partition" DESC, "offset" DESC) AS rn
  FROM counts WHERE user_id IS NOT NULL AND tweet_count >= 0)
WHERE rn = 1
"""

COUNT_FEED_REJECTS_SQL = f"""
SELECT * FROM (
  SELECT DISTINCT "partition", "offset", "key", hex("value") AS value_hex,
    CASE WHEN "key" IS NULL THEN 'null_key'
         WHEN "value" IS NULL THEN 'null_value'
         WHEN octet_length("value") <> 8 THEN 'bad_length'
         WHEN {_SIGNED_COUNT} < 0 THEN 'negative' END AS reason
  FROM count_updates)
WHERE reason IS NOT NULL
"""

AUDIT_COUNT_FEED_SQL = LOG_CTE + f"""
, sizes AS (
  SELECT user_id, window_start, count(*) AS size FROM timed WHERE NOT late GROUP BY ALL
), published AS (
  SELECT user_id, tweet_count, count(*) AS n FROM (
    SELECT DISTINCT "partition", "offset", "key" AS user_id, {_SIGNED_COUNT} AS tweet_count FROM count_updates)
  WHERE tweet_count > 0 GROUP BY ALL
), pairs AS (
  SELECT user_id, size AS tweet_count FROM sizes UNION SELECT user_id, tweet_count FROM published WHERE user_id IS NOT NULL
), audited AS (
  SELECT p.*,
    (SELECT count(*) FROM sizes s WHERE s.user_id = p.user_id AND s.size = p.tweet_count) AS n_final,
    (SELECT count(*) FROM sizes s WHERE s.user_id = p.user_id AND s.size >= p.tweet_count) AS n_reached,
    coalesce((SELECT max(n) FROM published b WHERE b.user_id = p.user_id AND b.tweet_count = p.tweet_count), 0) AS n_published
  FROM pairs p
)
SELECT * FROM audited WHERE n_published < n_final OR n_published > n_reached
"""
