"""Queries that prepare structured posts for publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chirpflow.operators import publish
from chirpflow.sources.tables import read_tweets


def publish_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts as keyed records carrying the unescaped message envelope."""
    return publish.encode_tweets(read_tweets(spark, tables_dir))


def publish_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts whose fields would not survive the message format, with reasons."""
    return publish.quarantine_reasons(read_tweets(spark, tables_dir))


def latest_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per post id, the latest version."""
    return publish.latest_tweets(read_tweets(spark, tables_dir))


def publish_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts published then decoded, with the fields that did not survive."""
    return publish.round_trip(read_tweets(spark, tables_dir))


PUBLISH_TWEETS_SQL = """
WITH stamped AS (
  SELECT *, coalesce(created_at, now()) AS t, epoch_us(coalesce(created_at, now())) AS us
  FROM tweets
)
SELECT tweet_id, user_id AS "key",
  '{"message":"' || 'user_id=' || coalesce(user_id, 'null')
  || '; timestamp=' || strftime(timezone('UTC', t), '%Y-%m-%dT%H:%M:%S')
  || CASE WHEN us % 1000000 = 0 THEN ''
          WHEN us % 1000 = 0 THEN '.' || lpad(CAST((us % 1000000) // 1000 AS VARCHAR), 3, '0')
          ELSE '.' || lpad(CAST(us % 1000000 AS VARCHAR), 6, '0') END
  || 'Z; tweet_text=' || coalesce(tweet_text, 'null')
  || '; hashtags=' || coalesce(hashtags, 'null') || '"}' AS "value"
FROM stamped
"""

PUBLISH_QUARANTINE_SQL = r"""
SELECT tweet_id, reasons FROM (
  SELECT tweet_id, list_filter([
    CASE WHEN regexp_matches(coalesce(user_id, '') || chr(1) || coalesce(tweet_text, '') || chr(1)
                             || coalesce(hashtags, ''), '[\n\r]') THEN 'line_break' END,
    CASE WHEN user_id IS NULL OR created_at IS NULL OR tweet_text IS NULL OR hashtags IS NULL
         THEN 'null_field' END,
    CASE WHEN coalesce(regexp_matches(user_id, '^[\x00-\x20]|[\x00-\x20]$'), false)
           OR coalesce(regexp_matches(tweet_text, '^[\x00-\x20]|[\x00-\x20]$'), false)
           OR coalesce(regexp_matches(hashtags, '^[\x00-\x20]|[\x00-\x20]$'), false)
         THEN 'padding' END,
    CASE WHEN coalesce(contains(user_id, '"'), false) OR coalesce(contains(tweet_text, '"'), false)
           OR coalesce(contains(hashtags, '"'), false) THEN 'quote' END,
    CASE WHEN coalesce(contains(user_id, ';'), false) OR coalesce(contains(tweet_text, ';'), false)
           OR coalesce(contains(hashtags, ';'), false) THEN 'separator' END
  ], lambda r: r IS NOT NULL) AS reasons
  FROM tweets)
WHERE len(reasons) > 0
"""

LATEST_TWEETS_SQL = """
SELECT tweet_id, user_id, created_at, tweet_text, hashtags FROM (
  SELECT *, row_number() OVER (PARTITION BY tweet_id
    ORDER BY created_at DESC NULLS LAST, tweet_text ASC NULLS FIRST,
             hashtags ASC NULLS FIRST, user_id ASC NULLS FIRST) AS rn
  FROM tweets)
WHERE rn = 1
"""

PUBLISH_ROUND_TRIP_SQL = r"""
WITH stamped AS (
  SELECT *, epoch_us(coalesce(created_at, now())) AS us, coalesce(created_at, now()) AS t FROM tweets
), encoded AS (
  SELECT tweet_id, user_id, tweet_text, hashtags,
    strftime(timezone('UTC', t), '%Y-%m-%dT%H:%M:%S')
    || CASE WHEN us % 1000000 = 0 THEN ''
            WHEN us % 1000 = 0 THEN '.' || lpad(CAST((us % 1000000) // 1000 AS VARCHAR), 3, '0')
            ELSE '.' || lpad(CAST(us % 1000000 AS VARCHAR), 6, '0') END || 'Z' AS ts
  FROM stamped
), valued AS (
  SELECT *, '{"message":"user_id=' || coalesce(user_id, 'null') || '; timestamp=' || ts
            || '; tweet_text=' || coalesce(tweet_text, 'null')
            || '; hashtags=' || coalesce(hashtags, 'null') || '"}' AS "value"
  FROM encoded
), parsed AS (
  SELECT *,
    CASE WHEN regexp_matches("value", '"message":"[^"\n\r\x{85}\x{2028}\x{2029}]*"')
         THEN regexp_extract("value", '"message":"([^"\n\r\x{85}\x{2028}\x{2029}]*)"', 1)
    END AS message
  FROM valued
), fielded AS (
  SELECT *,
    list_transform(
      list_filter(string_split_regex(message, ';[ \t\n\x0B\f\r]*'), lambda p: strpos(p, '=') > 0),
      lambda p: {'name': regexp_replace(split_part(p, '=', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                 'value': regexp_replace(substr(p, strpos(p, '=') + 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')}
    ) AS kv
  FROM parsed
), documented AS (
  SELECT *,
    map_from_entries(list_transform(
      list_filter(kv, lambda x, i: NOT list_contains(list_transform(kv[i + 1:], lambda y: y.name), x.name)),
      lambda x: {'key': x.name, 'value': x.value})) AS doc
  FROM fielded
)
SELECT tweet_id,
  coalesce(list_contains(list_transform(kv, lambda y: y.name), 'user_id')
           AND list_contains(list_transform(kv, lambda y: y.name), 'tweet_text'), false) AS decoded,
  list_filter([
    CASE WHEN doc['hashtags'] IS DISTINCT FROM hashtags THEN 'hashtags' END,
    CASE WHEN doc['timestamp'] IS DISTINCT FROM ts THEN 'timestamp' END,
    CASE WHEN doc['tweet_text'] IS DISTINCT FROM tweet_text THEN 'tweet_text' END,
    CASE WHEN doc['user_id'] IS DISTINCT FROM user_id THEN 'user_id' END
  ], lambda x: x IS NOT NULL) AS lost
FROM documented
"""
