"""The document archive: counts, fetches, dedupe, merge and coverage.

Archive rows carry ``doc`` as ``array<struct<name, value>>`` in insert
order.  Documents from the log are ``map<string,string>``; ``as_map``
converts stored documents to that form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chirpflow.operators import commits as commit_ops
from chirpflow.operators import decode


def as_map(doc: Column | str = "doc") -> Column:
    """A stored document as a map (names are unique within a document)."""
    c = F.col(doc) if isinstance(doc, str) else doc
    return F.map_from_entries(F.transform(c, lambda p: F.struct(p["name"], p["value"])))


def as_fields(doc: Column | str = "doc") -> Column:
    """A map document in the stored form, ``array<struct<name, value>>``."""
    c = F.col(doc) if isinstance(doc, str) else doc
    return F.transform(
        F.map_entries(c), lambda e: F.struct(e["key"].alias("name"), e["value"].alias("value"))
    )


def stored_field(doc: Column | str, name: str) -> Column:
    """Value of field ``name`` of a stored document, or null."""
    c = F.col(doc) if isinstance(doc, str) else doc
    return F.try_element_at(F.filter(c, lambda p: p["name"] == F.lit(name)), F.lit(1))["value"]


def count_documents(archive: DataFrame) -> DataFrame:
    """Number of stored documents, replays and position-less ones included."""
    return archive.agg(F.count(F.lit(1)).alias("n_documents"))


def first_documents(archive: DataFrame, n: int = 1) -> DataFrame:
    """First ``n`` documents by source position (position-less last), then id.

    Planned as a distributed top-k: each task keeps its ``n`` best rows.
    """
    return archive.orderBy(
        F.col("partition").asc_nulls_last(),
        F.col("offset").asc_nulls_last(),
        F.col("doc_id").asc(),
    ).limit(n).select("doc_id", "partition", "offset", "doc")


def dedupe_archive(archive: DataFrame) -> DataFrame:
    """One document per source position: the earliest insert, then smaller id.

    Documents without a position are all kept: each forms its own group
    through its ``doc_id``, so they do not collect in one task.  ``rank = 1``
    lets Spark cut every group to its best row before the shuffle.
    """
    group_key = [
        F.col("partition"),
        F.col("offset"),
        F.when(F.col("partition").isNull() | F.col("offset").isNull(), F.col("doc_id")),
    ]
    order = Window.partitionBy(*group_key).orderBy("inserted_at", "doc_id")
    return (
        archive.withColumn("_rank", F.row_number().over(order))
        .where(F.col("_rank") == 1)
        .select("doc_id", "partition", "offset", "inserted_at", "doc")
    )


def docs_per_user(archive: DataFrame) -> DataFrame:
    """Documents and distinct source positions per ``user_id`` field value."""
    with_user = archive.select(
        stored_field("doc", "user_id").alias("user_id"), "partition", "offset"
    ).where(F.col("user_id").isNotNull())
    return with_user.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_documents"),
        F.count_distinct("partition", "offset").alias("n_positions"),
    )


def field_coverage(archive: DataFrame) -> DataFrame:
    """How many stored documents carry each field name."""
    names = archive.select(F.explode(F.array_distinct(F.col("doc.name"))).alias("field"))
    return names.groupBy("field").agg(F.count(F.lit(1)).alias("n_documents"))


def archived_positions(archive: DataFrame) -> DataFrame:
    """Source positions present in the archive."""
    return archive.select("partition", "offset").where(
        F.col("partition").isNotNull() & F.col("offset").isNotNull()
    )


def missing_from_archive(docs: DataFrame, archive: DataFrame) -> DataFrame:
    """Log documents whose position has no archive row (an anti join)."""
    return docs.join(archived_positions(archive), ["partition", "offset"], "left_anti")


def merge_archive(archive: DataFrame, docs: DataFrame) -> DataFrame:
    """Existing documents unchanged plus log documents at new positions.

    Existing documents are never replaced; new ones get a null ``doc_id``.
    """
    existing = archive.select("doc_id", "partition", "offset", as_map("doc").alias("doc"))
    new = missing_from_archive(docs, archive).select(
        F.lit(None).cast("string").alias("doc_id"), "partition", "offset", "doc"
    )
    return existing.unionByName(new)


def archive_gaps(
    log: DataFrame, archive: DataFrame, commits: DataFrame, group: str = "archive-job"
) -> DataFrame:
    """Valid documents the archive job already passed but never stored."""
    passed = decode.valid_documents(commit_ops.before_resume(log, commits, group))
    return missing_from_archive(passed.select("partition", "offset"), archive)


def resume_archive(
    log: DataFrame, archive: DataFrame, commits: DataFrame, group: str = "archive-job"
) -> DataFrame:
    """Documents a restarted archive job stores: at or after its positions, new."""
    waiting = decode.valid_documents(commit_ops.at_or_after_resume(log, commits, group))
    return missing_from_archive(waiting, archive)


def coverage_per_partition(docs: DataFrame, archive: DataFrame) -> DataFrame:
    """Per log partition: valid documents, how many are archived, how many not."""
    stored = archived_positions(archive).distinct().withColumn("_stored", F.lit(True))
    joined = docs.select("partition", "offset").join(stored, ["partition", "offset"], "left")
    return joined.groupBy("partition").agg(
        F.count(F.lit(1)).alias("n_valid"),
        F.count_if(F.col("_stored").isNotNull()).alias("n_archived"),
        F.count_if(F.col("_stored").isNull()).alias("n_missing"),
    )
