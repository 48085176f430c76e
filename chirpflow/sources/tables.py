"""Batch reads of the landed tables, always with their declared schemas.

A tables folder holds one Parquet dataset per table, named
``<table>.parquet``.  Reading with the declared schema skips schema
inference and keeps column pruning and filter pushdown at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chirpflow import schemas


# Errors of reading a path where nothing has been written yet.
NOTHING_THERE = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the known tables, read with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def read_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed input log (``tweet_log``)."""
    return read_table(spark, tables_dir, "tweet_log")


def read_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Structured posts waiting to be published (``tweets``)."""
    return read_table(spark, tables_dir, "tweets")


def read_count_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The count topic as landed (``count_updates``)."""
    return read_table(spark, tables_dir, "count_updates")


def read_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document store (``tweet_archive``)."""
    return read_table(spark, tables_dir, "tweet_archive")


def read_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commit history of the reading jobs (``consumer_offsets``)."""
    return read_table(spark, tables_dir, "consumer_offsets")
