"""Log positions: one record per ``(partition, offset)``.

A log can land the same record twice (an identical row at the same
position) and a producer can re-send a record under a new offset.  The first
kind are copies of one record; the second are separate records.

Copies are identical rows, so any projection computed row by row is
identical for them too.  ``one_per_position`` therefore dedupes with
``distinct()`` on the slim projection the caller needs: every per-row parse
runs before the shuffle, only the narrow result is shuffled, and the
hash aggregate combines copies map-side (a position copied many times
cannot pile up in one task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def one_per_position(rows: DataFrame) -> DataFrame:
    """One row per log position.

    ``rows`` must hold ``partition`` and ``offset`` and only columns that
    are functions of the landed row (copies at a position agree on them).
    """
    return rows.distinct()


def duplicate_positions(log: DataFrame) -> DataFrame:
    """Positions that landed more than once, with the number of copies."""
    return (
        log.groupBy("partition", "offset")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def resent_records(log: DataFrame) -> DataFrame:
    """Records appended more than once under different offsets.

    Records are grouped by ``(partition, key, value, record_ts)``; nulls
    group with nulls.  Each group with several distinct offsets gives its
    first offset and the number of offsets.

    Values are the bulk of a log, so the grouping runs in two passes.  The
    first shuffles only ``partition, offset, record_ts`` and a 64-bit hash
    of key and value, and finds the candidate groups with several offsets.
    The second compares exact keys and values, for candidate records only.
    """
    fingerprint = F.xxhash64(F.col("key"), F.col("value"))
    slim = one_per_position(
        log.select("partition", "offset", "record_ts", fingerprint.alias("_fingerprint"))
    )
    candidates = (
        slim.groupBy("partition", "record_ts", "_fingerprint")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .drop("_n")
    )
    suspects = log.select(
        "partition", "offset", "record_ts", "key", "value", fingerprint.alias("_fingerprint")
    ).join(candidates, ["partition", "record_ts", "_fingerprint"], "left_semi")
    records = one_per_position(suspects.drop("_fingerprint"))
    return (
        records.groupBy("partition", "key", "value", "record_ts")
        .agg(F.min("offset").alias("first_offset"), F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") > 1)
        .select("partition", "key", "record_ts", "first_offset", "n_copies")
    )


def missing_offsets(log: DataFrame, block_size: int = 1 << 20) -> DataFrame:
    """Runs of offsets that never landed, between a partition's least and greatest offset.

    Offsets are compared with the one before them inside blocks of
    ``block_size`` offsets, and each block's first offset with the last one of
    the block before it, so that a partition is never gathered in one task.
    """
    blocked = log.select("partition", "offset", F.expr(f"`offset` div {int(block_size)}").alias("_block")).distinct()
    before = F.lag("offset").over(Window.partitionBy("partition", "_block").orderBy("offset"))
    inside = blocked.select("partition", "offset", before.alias("_before"))
    ends = blocked.groupBy("partition", "_block").agg(F.min("offset").alias("offset"), F.max("offset").alias("_last"))
    before = F.lag("_last").over(Window.partitionBy("partition").orderBy("_block"))
    between = ends.select("partition", "offset", before.alias("_before"))
    return (
        inside.unionByName(between)
        .where(F.col("offset") - F.col("_before") > 1)
        .select(
            "partition",
            (F.col("_before") + 1).alias("first_missing"),
            (F.col("offset") - 1).alias("last_missing"),
            (F.col("offset") - F.col("_before") - 1).alias("n_missing"),
        )
    )
