"""The no-grace lateness rule, decided record by record.

A log partition's *stream time* at a record is the greatest ``record_ts``
among records at lower offsets of that partition.  A record is late when
its window's end plus the grace period is at or before its stream time;
late records are not counted.  This is the per-record rule of a stream
processor that keeps one clock per input partition, and unlike a Spark
watermark it does not depend on how the stream was cut into batches.

The stream time is a running maximum in offset order.  A plain
``Window.partitionBy("partition")`` would put a whole log partition into
one task, and a single partition may hold a large share of the log.  The
running maximum is computed in two levels instead:

1. Offsets are cut into blocks of ``block_size`` positions.  Each
   ``(partition, block)`` group holds at most ``block_size`` records, and
   the running maximum inside a block is a window over that group only.
2. The maximum of each block is an ordinary aggregate; a window over the
   block maxima (one row per block, so tiny) gives the maximum of all
   earlier blocks of the partition.

The stream time is the greater of the two.  The big side is shuffled once,
by ``(partition, block)``, and the join with the block table reuses that
partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chirpflow.functions import times

# Offsets per block of the two-level running maximum.
DEFAULT_BLOCK_SIZE = 1 << 20

_BLOCK = "_offset_block"


def with_stream_time(
    records: DataFrame,
    block_size: int = DEFAULT_BLOCK_SIZE,
    initial_clock: DataFrame | None = None,
) -> DataFrame:
    """Add ``stream_time``: the greatest ``record_ts`` at lower offsets.

    ``records`` must hold one row per position (see
    ``positions.one_per_position``) with ``partition``, ``offset`` and
    ``record_ts``.  ``stream_time`` is null for a partition's first record.

    ``initial_clock`` (``partition, clock``) carries stream time from
    earlier input, as a streaming job does between micro-batches; it has
    one row per log partition and is broadcast.
    """
    blocked = records.withColumn(_BLOCK, F.expr(f"`offset` div {int(block_size)}"))

    earlier_blocks = Window.partitionBy("partition").orderBy(_BLOCK).rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_clock = (
        blocked.groupBy("partition", _BLOCK)
        .agg(F.max("record_ts").alias("_block_max"))
        .select(
            "partition",
            _BLOCK,
            F.max("_block_max").over(earlier_blocks).alias("_before_block"),
        )
    )

    earlier_in_block = Window.partitionBy("partition", _BLOCK).orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    within = blocked.withColumn("_in_block", F.max("record_ts").over(earlier_in_block))

    joined = within.join(block_clock, ["partition", _BLOCK], "inner")
    parts = [F.col("_in_block"), F.col("_before_block")]
    if initial_clock is not None:
        joined = joined.join(
            F.broadcast(initial_clock.select("partition", F.col("clock").alias("_initial"))),
            "partition",
            "left",
        )
        parts.append(F.col("_initial"))
    return joined.withColumn("stream_time", F.greatest(*parts)).drop(
        _BLOCK, "_in_block", "_before_block", "_initial"
    )


def is_late(
    window_end_col: Column,
    stream_time: Column | str = "stream_time",
    grace_seconds: int = 0,
) -> Column:
    """True when the window closed (end plus grace) at or before stream time."""
    st = F.col(stream_time) if isinstance(stream_time, str) else stream_time
    closes = times.shift(window_end_col, grace_seconds) if grace_seconds else window_end_col
    return F.coalesce(closes <= st, F.lit(False))


def with_lateness(
    records: DataFrame,
    size_seconds: int = times.WINDOW_SECONDS,
    grace_seconds: int = 0,
    block_size: int = DEFAULT_BLOCK_SIZE,
    initial_clock: DataFrame | None = None,
) -> DataFrame:
    """Add ``window_start``, ``window_end``, ``stream_time`` and ``late``."""
    timed = with_stream_time(records, block_size, initial_clock)
    start = times.window_start("record_ts", size_seconds)
    return (
        timed.withColumn("window_start", start)
        .withColumn("window_end", times.shift("window_start", size_seconds))
        .withColumn("late", is_late(F.col("window_end"), "stream_time", grace_seconds))
    )
