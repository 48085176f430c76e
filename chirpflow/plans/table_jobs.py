"""Batch jobs that write tables: publishing, quarantine, archive upkeep, drains.

Each job takes DataFrames and target paths, writes its output with Spark
and returns what it wrote as a DataFrame read back from the target, so a
caller can check or chain it.  Re-running a job is safe: merges and
resumptions skip what the target already holds, and drains advance their
commits.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow import schemas
from chirpflow.operators import archive as archive_ops
from chirpflow.operators import commits as commit_ops
from chirpflow.operators import decode, publish
from chirpflow.session import scratch_path
from chirpflow.sources.log_folder import read_log_folder, write_log
from chirpflow.sources.tables import NOTHING_THERE


def _read_or_none(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing is there yet."""
    reader = spark.read.schema(schema) if schema else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in NOTHING_THERE:
            raise
        return None


def write_rejects(log: DataFrame, path: str) -> DataFrame:
    """Write the raw log records that carry no message envelope."""
    decode.malformed_records(log).write.mode("overwrite").parquet(path)
    return log.sparkSession.read.schema(schemas.REJECTS).parquet(path)


def write_repairs(log: DataFrame, repaired_path: str, lost_path: str) -> DataFrame:
    """Write malformed records that can be repaired as log records, the others with their raw value.

    The first folder is in the log's form, ready for the reading jobs; it is returned.
    """
    spark, staged = log.sparkSession, scratch_path(log.sparkSession, "repairs")
    decode.repair_malformed(log).write.parquet(staged)
    found = spark.read.parquet(staged)
    found.where("repaired IS NULL").drop("repaired").write.parquet(lost_path)
    write_log(found.where("repaired IS NOT NULL").withColumn("value", F.col("repaired")), repaired_path)
    return read_log_folder(spark, repaired_path)


def write_quarantine(tweets: DataFrame, path: str) -> DataFrame:
    """Write the posts the message format would damage, with their reasons."""
    publish.quarantine_reasons(tweets).write.mode("overwrite").parquet(path)
    return tweets.sparkSession.read.parquet(path)


def publish_posts(
    tweets: DataFrame,
    log_path: str,
    partitions: int = publish.DEFAULT_LOG_PARTITIONS,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Publish posts to a log folder: one key per log partition, dense offsets.

    With ``quarantine_path`` the damaged posts are written there and only
    the others are published.  Offsets continue after the records already in
    the log folder, so publishing again appends.
    """
    spark = tweets.sparkSession
    rows = tweets
    if quarantine_path:
        write_quarantine(tweets, quarantine_path)
        rows = publish.publishable(tweets)
    existing = _read_or_none(spark, log_path)
    first_offsets = None
    if existing is not None:
        first_offsets = read_log_folder(spark, log_path).groupBy("partition").agg(
            (F.max("offset") + 1).alias("first_offset")
        )
    records = publish.assign_positions(
        publish.encode_tweets(rows), partitions, first_offsets=first_offsets
    )
    write_log(records, log_path, mode="append")
    return read_log_folder(spark, log_path)


def write_deduped_archive(archive: DataFrame, path: str) -> DataFrame:
    """Write the archive reduced to one document per source position."""
    archive_ops.dedupe_archive(archive).write.mode("overwrite").parquet(path)
    return archive.sparkSession.read.parquet(path)


def merge_into_archive(archive: DataFrame, log: DataFrame, path: str) -> DataFrame:
    """Write the archive plus the log's valid documents at new positions.

    The merged table keeps the stored form (``array<struct<name, value>>``)
    so it can be merged again; a second merge of the same log adds nothing.
    New documents get a null ``doc_id`` and the time of the merge.
    """
    docs = decode.valid_documents(log)
    new = archive_ops.missing_from_archive(docs, archive).select(
        F.lit(None).cast("string").alias("doc_id"),
        "partition",
        "offset",
        F.current_timestamp().alias("inserted_at"),
        archive_ops.as_fields("doc").alias("doc"),
    )
    merged = archive.select("doc_id", "partition", "offset", "inserted_at", "doc").unionByName(new)
    merged.write.mode("overwrite").parquet(path)
    return archive.sparkSession.read.schema(schemas.ARCHIVE).parquet(path)


def drain(
    log: DataFrame, commits_path: str, output_path: str, group: str = "decode-job"
) -> DataFrame:
    """Read what waits for ``group``, write it, and commit the next positions.

    Commits are appended to ``commits_path`` (the commit history), one per
    partition read: the offset after the last record.  A second drain with
    no new records returns nothing.  Every drain writes a folder of its own in
    ``output_path``, which can be read as a whole; returned is this drain's.
    """
    spark = log.sparkSession
    commits = _read_or_none(spark, commits_path, schemas.COMMITS)
    if commits is None:
        commits = spark.createDataFrame([], schemas.COMMITS)
    drained = commit_ops.drain_records(log, commits, group)
    folder = f"{output_path.rstrip('/')}/drain={uuid.uuid4().hex}"
    drained.write.parquet(folder)
    written = spark.read.schema(schemas.RECORDS).parquet(folder)
    commit_ops.next_commits(written, group, commits).write.mode("append").parquet(commits_path)
    return written


def resume_archive(
    log: DataFrame,
    archive_path: str,
    commits_path: str,
    group: str = "archive-job",
) -> DataFrame:
    """Restart the archive job: store new documents from its commits on.

    Documents at or after the committed positions whose position the
    archive lacks are appended to ``archive_path``; the job's commits then
    advance past the records it read.  Returns the appended documents.
    """
    spark = log.sparkSession
    commits = _read_or_none(spark, commits_path, schemas.COMMITS)
    if commits is None:
        commits = spark.createDataFrame([], schemas.COMMITS)
    archive = _read_or_none(spark, archive_path, schemas.ARCHIVE)
    if archive is None:
        archive = spark.createDataFrame([], schemas.ARCHIVE)
    read = commit_ops.at_or_after_resume(log.select("partition", "offset"), commits, group)
    docs = archive_ops.resume_archive(log, archive, commits, group)
    batch_time = F.current_timestamp()
    new = docs.select(
        F.lit(None).cast("string").alias("doc_id"),
        "partition",
        "offset",
        batch_time.alias("inserted_at"),
        archive_ops.as_fields("doc").alias("doc"),
    )
    staged = scratch_path(spark, "resume-archive")
    new.write.parquet(staged)
    appended = spark.read.schema(schemas.ARCHIVE).parquet(staged)
    appended.write.mode("append").parquet(archive_path)
    commit_ops.next_commits(read, group, commits).write.mode("append").parquet(commits_path)
    return appended
