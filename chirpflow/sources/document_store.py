"""Store writers for the archive job: functions that take a batch of documents and its id.

A batch that failed half way is handed over again, so a store keeps one
document per log position, whatever is delivered twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.operators.archive import as_fields

Store = Callable[[DataFrame, int], None]


def folder_store(path: str) -> Store:
    """Documents as ordered fields in a Parquet folder; each delivery is a folder of its own."""

    def store(docs: DataFrame, batch_id: int) -> None:
        fields = docs.select("partition", "offset", as_fields("doc").alias("doc"))
        fields.write.parquet(f"{path.rstrip('/')}/delivery={uuid.uuid4().hex}")

    return store


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """``partition, offset, doc`` of a folder store, one row per position."""
    return spark.read.parquet(path).select("partition", "offset", "doc").distinct()


def connector_store(source: str, options: dict[str, str]) -> Store:
    """Documents through a Spark connector, for example ``mongodb``, named by position as ``_id``.

    A connector that replaces documents of an equal ``_id`` stores no second
    one if a batch is delivered again.
    """

    def store(docs: DataFrame, batch_id: int) -> None:
        position = F.concat_ws(":", F.col("partition").cast("string"), F.col("offset").cast("string"))
        docs.select(position.alias("_id"), "partition", "offset", "doc").write.format(source).options(**options).mode("append").save()

    return store
