"""Queries that audit how records landed in the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chirpflow.operators import positions
from chirpflow.sources.tables import read_log


def duplicate_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log positions that landed more than once."""
    return positions.duplicate_positions(read_log(spark, tables_dir))


def resent_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records the producer appended more than once under different offsets."""
    return positions.resent_records(read_log(spark, tables_dir))


def missing_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of log positions that never landed."""
    return positions.missing_offsets(read_log(spark, tables_dir))


DUPLICATE_POSITIONS_SQL = """
SELECT "partition", "offset", count(*) AS copies FROM tweet_log
GROUP BY ALL HAVING count(*) > 1
"""

RESENT_RECORDS_SQL = """
SELECT "partition", "key", record_ts, min("offset") AS first_offset, count(*) AS n_copies
FROM (SELECT DISTINCT "partition", "offset", record_ts, "key", "value" FROM tweet_log)
GROUP BY "partition", "key", "value", record_ts
HAVING count(*) > 1
"""

MISSING_OFFSETS_SQL = """
SELECT "partition", before + 1 AS first_missing, "offset" - 1 AS last_missing, "offset" - before - 1 AS n_missing
FROM (SELECT *, lag("offset") OVER (PARTITION BY "partition" ORDER BY "offset") AS before
      FROM (SELECT DISTINCT "partition", "offset" FROM tweet_log))
WHERE "offset" - before > 1
"""
