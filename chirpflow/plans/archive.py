"""Queries over the document archive, alone and against the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chirpflow.operators import archive as archive_ops
from chirpflow.operators import decode
from chirpflow.plans.sql_common import LATEST_COMMITS_CTE, LOG_CTE
from chirpflow.sources.tables import read_archive, read_commits, read_log


def count_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of documents stored in the archive."""
    return archive_ops.count_documents(read_archive(spark, tables_dir))


def first_documents(spark: SparkSession, tables_dir: str, n: int = 1) -> DataFrame:
    """The first ``n`` stored documents by source position."""
    return archive_ops.first_documents(read_archive(spark, tables_dir), n)


def dedupe_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive reduced to one document per source position (first insert)."""
    return archive_ops.dedupe_archive(read_archive(spark, tables_dir))


def archive_docs_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived documents and distinct source positions per user."""
    return archive_ops.docs_per_user(read_archive(spark, tables_dir))


def archive_field_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many archived documents carry each field name."""
    return archive_ops.field_coverage(read_archive(spark, tables_dir))


def merge_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive plus the log's valid documents at positions not yet stored."""
    docs = decode.valid_documents(read_log(spark, tables_dir))
    return archive_ops.merge_archive(read_archive(spark, tables_dir), docs)


def archive_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid log records the archive job passed without storing them."""
    return archive_ops.archive_gaps(
        read_log(spark, tables_dir), read_archive(spark, tables_dir), read_commits(spark, tables_dir)
    )


def resume_archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents a restarted archive job stores: new positions from its commits on."""
    return archive_ops.resume_archive(
        read_log(spark, tables_dir), read_archive(spark, tables_dir), read_commits(spark, tables_dir)
    ).select("partition", "offset", "doc")


def archive_coverage_per_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log partition: valid log documents, archived ones and missing ones."""
    docs = decode.valid_documents(read_log(spark, tables_dir))
    return archive_ops.coverage_per_partition(docs, read_archive(spark, tables_dir))


COUNT_DOCUMENTS_SQL = """
SELECT count(*) AS n_documents FROM tweet_archive
"""

FIRST_DOCUMENTS_SQL = """
SELECT doc_id, "partition", "offset", doc FROM tweet_archive
ORDER BY "partition" ASC NULLS LAST, "offset" ASC NULLS LAST, doc_id
LIMIT 1
"""

DEDUPE_ARCHIVE_SQL = """
SELECT doc_id, "partition", "offset", inserted_at, doc FROM tweet_archive
WHERE "partition" IS NULL OR "offset" IS NULL
UNION ALL
SELECT doc_id, "partition", "offset", inserted_at, doc FROM (
  SELECT *, row_number() OVER (PARTITION BY "partition", "offset" ORDER BY inserted_at, doc_id) AS rn
  FROM tweet_archive WHERE "partition" IS NOT NULL AND "offset" IS NOT NULL)
WHERE rn = 1
"""

ARCHIVE_DOCS_PER_USER_SQL = """
SELECT user_id, count(*) AS n_documents,
       count(DISTINCT CASE WHEN "partition" IS NOT NULL AND "offset" IS NOT NULL
                           THEN ("partition", "offset") END) AS n_positions
FROM (SELECT list_filter(doc, lambda p: p.name = 'user_id')[1].value AS user_id,
             "partition", "offset"
      FROM tweet_archive)
WHERE user_id IS NOT NULL
GROUP BY user_id
"""

ARCHIVE_FIELD_COVERAGE_SQL = """
SELECT field, count(*) AS n_documents
FROM (SELECT unnest(list_distinct(list_transform(doc, lambda p: p.name))) AS field
      FROM tweet_archive)
GROUP BY field
"""

MERGE_ARCHIVE_SQL = LOG_CTE + """
SELECT doc_id, "partition", "offset",
       map_from_entries(list_transform(doc, lambda p: {'key': p.name, 'value': p.value})) AS doc
FROM tweet_archive
UNION ALL
SELECT CAST(NULL AS VARCHAR), d."partition", d."offset", d.doc FROM documented d
WHERE d.message IS NOT NULL AND d.valid
  AND NOT EXISTS (SELECT 1 FROM tweet_archive a
                  WHERE a."partition" = d."partition" AND a."offset" = d."offset")
"""

ARCHIVE_GAPS_SQL = LOG_CTE + ", " + LATEST_COMMITS_CTE + """
SELECT d."partition", d."offset" FROM documented d
JOIN latest l ON l.group_id = 'archive-job' AND l."partition" = d."partition"
WHERE d.message IS NOT NULL AND d.valid AND d."offset" < l.committed_offset
  AND NOT EXISTS (SELECT 1 FROM tweet_archive a
                  WHERE a."partition" = d."partition" AND a."offset" = d."offset")
"""

RESUME_ARCHIVE_JOB_SQL = LOG_CTE + ", " + LATEST_COMMITS_CTE + """
SELECT d."partition", d."offset", d.doc FROM documented d
LEFT JOIN latest l ON l.group_id = 'archive-job' AND l."partition" = d."partition"
WHERE d.message IS NOT NULL AND d.valid
  AND (l.committed_offset IS NULL OR d."offset" >= l.committed_offset)
  AND NOT EXISTS (SELECT 1 FROM tweet_archive a
                  WHERE a."partition" = d."partition" AND a."offset" = d."offset")
"""

ARCHIVE_COVERAGE_PER_PARTITION_SQL = LOG_CTE + """
SELECT d."partition", count(*) AS n_valid,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM tweet_archive a
                        WHERE a."partition" = d."partition" AND a."offset" = d."offset")) AS n_archived,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM tweet_archive a
                        WHERE a."partition" = d."partition" AND a."offset" = d."offset")) AS n_missing
FROM documented d WHERE d.message IS NOT NULL AND d.valid
GROUP BY d."partition"
"""
