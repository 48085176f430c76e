"""Queries that decode the input log record by record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.operators import decode
from chirpflow.plans.sql_common import LOG_CTE
from chirpflow.sources.tables import read_log


def extract_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's inner message text, or null when it has no envelope."""
    return decode.extract_messages(read_log(spark, tables_dir))


def key_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record re-keyed by the user its message names (or UNKNOWN_USER)."""
    return decode.key_by_user(read_log(spark, tables_dir))


def quarantine_malformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records without a message envelope: the reject table."""
    return decode.malformed_records(read_log(spark, tables_dir))


def decode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message as a document, flagged valid when it has the required names."""
    return decode.to_documents(read_log(spark, tables_dir))


def decode_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message split into ordered name-value field rows."""
    return decode.explode_fields(read_log(spark, tables_dir))


def archive_valid_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One document per record whose message has user_id and tweet_text."""
    return decode.valid_documents(read_log(spark, tables_dir))


def filter_kafka_posts(spark: SparkSession, tables_dir: str, tag: str = "kafka") -> DataFrame:
    """Records whose message carries ``hashtags=<tag>``, forwarded unchanged."""
    return decode.filter_hashtag(read_log(spark, tables_dir), tag)


def key_mismatch_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose producer key is not the user they are counted under."""
    return decode.key_mismatch(read_log(spark, tables_dir))


def parse_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose counting key differs from their document's user_id."""
    return decode.parse_disagreements(read_log(spark, tables_dir))


def decoded_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records as flat posts with a parsed creation time."""
    return decode.decoded_posts(read_log(spark, tables_dir))


def field_name_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field names found in messages, with pair and record counts."""
    return decode.field_name_profile(read_log(spark, tables_dir))


# DuckDB statements of what each query returns, over views named like the
# tables.  LOG_CTE defines records, parsed, keyed, fielded, documented, timed.
def repair_malformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that readers reject, with a repaired value or none."""
    found = decode.repair_malformed(read_log(spark, tables_dir))
    return found.select("partition", "offset", "record_ts", "key", F.col("repaired").alias("value"))


EXTRACT_MESSAGES_SQL = LOG_CTE + """
SELECT "partition", "offset", message FROM parsed
"""

KEY_BY_USER_SQL = LOG_CTE + """
SELECT "partition", "offset", record_ts, user_id FROM keyed
"""

QUARANTINE_MALFORMED_SQL = LOG_CTE + """
SELECT "partition", "offset", "value" FROM parsed WHERE message IS NULL
"""

DECODE_DOCUMENTS_SQL = LOG_CTE + """
SELECT "partition", "offset", doc, valid FROM documented WHERE message IS NOT NULL
"""

DECODE_LOG_SQL = LOG_CTE + """
SELECT "partition", "offset", CAST(pos - 1 AS INTEGER) AS pos,
       pair.name AS field, pair.value AS field_value
FROM (SELECT "partition", "offset", unnest(kv) AS pair, unnest(generate_series(1, len(kv))) AS pos
      FROM fielded WHERE message IS NOT NULL)
"""

ARCHIVE_VALID_POSTS_SQL = LOG_CTE + """
SELECT "partition", "offset", doc FROM documented WHERE message IS NOT NULL AND valid
"""

FILTER_KAFKA_POSTS_SQL = LOG_CTE + """
SELECT "partition", "offset", record_ts, "key", "value" FROM parsed
WHERE message IS NOT NULL AND contains(message, 'hashtags=kafka')
"""

KEY_MISMATCH_RECORDS_SQL = LOG_CTE + """
SELECT "partition", "offset", "key", user_id FROM keyed
WHERE "key" IS NULL OR "key" <> user_id
"""

PARSE_DISAGREEMENTS_SQL = LOG_CTE + """
SELECT "partition", "offset", user_id, doc['user_id'] AS doc_user_id FROM documented
WHERE message IS NOT NULL AND map_contains(doc, 'user_id') AND user_id <> doc['user_id']
"""

DECODED_POSTS_SQL = LOG_CTE + r"""
, posts AS (
  SELECT "partition", "offset", doc['user_id'] AS user_id, doc['tweet_text'] AS tweet_text,
         CASE WHEN map_contains(doc, 'hashtags') THEN doc['hashtags'] END AS hashtags,
         CASE WHEN map_contains(doc, 'timestamp') THEN doc['timestamp'] END AS ts_text
  FROM documented WHERE message IS NOT NULL AND valid
)
SELECT "partition", "offset", user_id, tweet_text, hashtags,
  CASE
    WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z')
      THEN timezone('UTC', try_strptime(substr(ts_text, 1, 19), '%Y-%m-%dT%H:%M:%S')
           + to_microseconds(CASE WHEN length(ts_text) > 20
               THEN CAST(rpad(substr(ts_text, 21, least(length(ts_text) - 21, 6)), 6, '0') AS BIGINT)
               ELSE 0 END))
    WHEN regexp_full_match(ts_text, '[0-9]+')
         AND try_cast(ts_text AS BIGINT) <= 9223372036854775
      THEN timezone('UTC', epoch_ms(CAST(ts_text AS BIGINT)))
  END AS posted_at
FROM posts
"""

FIELD_NAME_PROFILE_SQL = LOG_CTE + """
, pairs AS (
  SELECT "partition", "offset", unnest(kv).name AS field FROM fielded WHERE message IS NOT NULL
)
SELECT field, sum(n) AS n_pairs, count(*) AS n_records
FROM (SELECT field, "partition", "offset", count(*) AS n FROM pairs GROUP BY ALL)
GROUP BY field
"""

REPAIR_MALFORMED_SQL = LOG_CTE + r"""
, lines AS (
  SELECT *, regexp_replace("value", '[\n\r\x{85}\x{2028}\x{2029}]', ' ', 'g') AS line FROM parsed WHERE message IS NULL
), found AS (
  SELECT *, CASE WHEN contains(line, '"message"')
      THEN CASE WHEN regexp_matches(line, '"message"[ \t]*:[ \t]*"[^"]*"')
           THEN regexp_extract(line, '"message"[ \t]*:[ \t]*"([^"]*)"', 1) END
      WHEN NOT contains(line, '"') THEN line END AS body
  FROM lines
), named AS (
  SELECT *, list_transform(list_filter(string_split(body, ';'), lambda p: strpos(p, '=') > 0),
      lambda p: regexp_replace(split_part(p, '=', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS names
  FROM found
)
SELECT "partition", "offset", record_ts, "key",
  CASE WHEN list_contains(names, 'user_id') AND list_contains(names, 'tweet_text')
       THEN '{"message":"' || body || '"}' END AS "value"
FROM named
"""
