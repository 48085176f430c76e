"""Erasing one user from all tables on request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chirpflow.operators import erase
from chirpflow.sources.tables import read_table, table_path

DEFAULT_USER = "u42"


def erase_user(spark: SparkSession, tables_dir: str, user: str = DEFAULT_USER) -> DataFrame:
    """The records that erasing a user removes, in every table that holds any."""
    return erase.records_of({name: read_table(spark, tables_dir, name) for name in erase.RECORD_KEYS}, user)


def write_without_user(spark: SparkSession, tables_dir: str, output_dir: str, user: str = DEFAULT_USER) -> None:
    """Write the tables that may hold ``user`` to ``output_dir`` without their records, all else unchanged.

    The tables in ``tables_dir`` stay; readers move to the new folder once it
    is complete.
    """
    for name in erase.RECORD_KEYS:
        kept = erase.without_user(spark.read.parquet(table_path(tables_dir, name)), name, user)
        kept.write.parquet(table_path(output_dir, name))


ERASE_USER_SQL = r"""
WITH stripped AS (
  SELECT 'tweets' AS source, CAST(tweet_id AS VARCHAR) AS record_id, user_id AS owner, NULL AS "value" FROM tweets
  UNION ALL SELECT 'tweet_log', "partition" || ':' || "offset", "key", "value" FROM tweet_log
  UNION ALL SELECT 'count_updates', "partition" || ':' || "offset", "key", NULL FROM count_updates
  UNION ALL SELECT 'tweet_archive', doc_id, field."value", NULL
    FROM (SELECT doc_id, unnest(doc) AS field FROM tweet_archive) WHERE field."name" = 'user_id'
)
SELECT DISTINCT source, record_id FROM stripped
WHERE regexp_replace(owner, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = 'u42'
   OR regexp_matches("value", '(^|[^A-Za-z0-9_])user_id[\x00-\x20]*=[\x00-\x20]*u42([^A-Za-z0-9_]|$)')
"""
