"""Windowed counts over the whole log, with no lateness rule (backfills)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chirpflow.operators import windows
from chirpflow.plans.sql_common import LOG_CTE
from chirpflow.sources.tables import read_log


def window_counts_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per counting key and 30-second window; every record counts."""
    return windows.window_counts(read_log(spark, tables_dir))


def kafka_posts_per_window(spark: SparkSession, tables_dir: str, tag: str = "kafka") -> DataFrame:
    """Per counting key and window, the posts passing the hashtag filter."""
    return windows.hashtag_window_counts(read_log(spark, tables_dir), tag)


def tag_counts_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per hashtag value and window, to show which tags trend."""
    return windows.tag_window_counts(read_log(spark, tables_dir))


def users_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and distinct posting users per window."""
    return windows.users_per_window(read_log(spark, tables_dir))


def kafka_share_per_window(spark: SparkSession, tables_dir: str, tag: str = "kafka") -> DataFrame:
    """Per window, records passing the hashtag filter and their share."""
    return windows.hashtag_share(read_log(spark, tables_dir), tag)


def user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per counting key: records, active windows, busiest window, first/last time."""
    return windows.user_activity(read_log(spark, tables_dir))


def busiest_window_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each counting key's window or windows with the most posts."""
    return windows.busiest_windows(windows.window_counts(read_log(spark, tables_dir))).select(
        "user_id", "window_start", "tweet_count"
    )


def trending_tags(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Per hour, the hashtags whose use rose most against the hour before."""
    return windows.trending_tags(read_log(spark, tables_dir), n)



WINDOW_COUNTS_BATCH_SQL = LOG_CTE + """
SELECT user_id, window_start, window_end, count(*) AS tweet_count FROM keyed GROUP BY ALL
"""

KAFKA_POSTS_PER_WINDOW_SQL = LOG_CTE + """
SELECT user_id, window_start, window_end, count(*) AS tweet_count FROM keyed
WHERE message IS NOT NULL AND contains(message, 'hashtags=kafka')
GROUP BY ALL
"""

TAG_COUNTS_PER_WINDOW_SQL = LOG_CTE + """
SELECT hashtags, window_start, window_end, count(*) AS tweet_count
FROM (SELECT list_filter(kv, lambda p: p.name = 'hashtags')[-1].value AS hashtags,
             window_start, window_end
      FROM fielded WHERE message IS NOT NULL)
WHERE hashtags IS NOT NULL
GROUP BY ALL
"""

USERS_PER_WINDOW_SQL = LOG_CTE + """
SELECT window_start, count(*) AS n_records, count(DISTINCT user_id) AS n_users
FROM keyed GROUP BY window_start
"""

KAFKA_SHARE_PER_WINDOW_SQL = LOG_CTE + """
SELECT window_start, n_records, n_kept, n_kept / n_records AS share
FROM (SELECT window_start, count(*) AS n_records,
             count(*) FILTER (WHERE message IS NOT NULL AND contains(message, 'hashtags=kafka')) AS n_kept
      FROM keyed GROUP BY window_start)
"""

USER_ACTIVITY_SQL = LOG_CTE + """
SELECT user_id, sum(n) AS n_records, count(*) AS n_windows, max(n) AS max_window_count,
       min(first_ts) AS first_ts, max(last_ts) AS last_ts
FROM (SELECT user_id, window_start, count(*) AS n, min(record_ts) AS first_ts,
             max(record_ts) AS last_ts
      FROM keyed GROUP BY ALL)
GROUP BY user_id
"""

BUSIEST_WINDOW_PER_USER_SQL = LOG_CTE + """
, counts AS (SELECT user_id, window_start, count(*) AS tweet_count FROM keyed GROUP BY ALL)
SELECT user_id, window_start, tweet_count FROM counts c
WHERE tweet_count = (SELECT max(tweet_count) FROM counts d WHERE d.user_id = c.user_id)
"""

TRENDING_TAGS_SQL = LOG_CTE + r"""
, tagged AS (
  SELECT "partition", "offset", to_timestamp((epoch_ms(record_ts) // 3600000) * 3600) AS hour_start,
         list_last(list_filter(string_split(message, ';'), lambda p: strpos(p, '=') > 0
           AND regexp_replace(split_part(p, '=', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = 'hashtags')) AS piece
  FROM parsed
), counted AS (
  SELECT hour_start, hashtag, count(*) AS tweet_count FROM (
    SELECT hour_start, unnest(list_distinct(list_filter(list_transform(
      string_split(substr(piece, strpos(piece, '=') + 1), ','),
      lambda t: translate(regexp_replace(t, '^[#\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                          'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')), lambda t: t <> ''))) AS hashtag
    FROM tagged)
  GROUP BY ALL
), changed AS (
  SELECT c.*, c.tweet_count - coalesce(b.tweet_count, 0) AS rise
  FROM counted c LEFT JOIN counted b ON b.hashtag = c.hashtag AND b.hour_start = c.hour_start - INTERVAL 1 HOUR
)
SELECT hour_start, rank, hashtag, tweet_count, rise FROM (
  SELECT *, row_number() OVER (PARTITION BY hour_start ORDER BY rise DESC, hashtag) AS rank FROM changed WHERE rise > 0)
WHERE rank <= 10
"""
