"""The count topic: ``(user, count)`` records with 8-byte big-endian counts.

The count job publishes every change of a window count with the window
removed, so a key has runs of rising counts, one run per window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chirpflow.functions import codec
from chirpflow.operators.positions import one_per_position


def decode_counts(topic: DataFrame) -> DataFrame:
    """Count records decoded row by row (copies of a position kept)."""
    return topic.select(
        "partition",
        "offset",
        "record_ts",
        F.col("key").alias("user_id"),
        codec.bytes_to_long("value").alias("tweet_count"),
    )


def read_count_feed(topic: DataFrame) -> DataFrame:
    """``partition, offset, record_ts, user_id, tweet_count`` per record.

    ``tweet_count`` is the signed big-endian reading of an 8-byte value and
    null for any other size; keys are kept exactly as landed.
    """
    return one_per_position(decode_counts(topic))


def count_feed_rejects(topic: DataFrame) -> DataFrame:
    """Records a reader cannot use, with the first reason that applies."""
    value = F.col("value")
    reason = (
        F.when(F.col("key").isNull(), F.lit("null_key"))
        .when(value.isNull(), F.lit("null_value"))
        .when(F.octet_length(value) != codec.COUNT_BYTES, F.lit("bad_length"))
        .when(codec.bytes_to_long(value) < 0, F.lit("negative"))
    )
    flagged = topic.select(
        "partition",
        "offset",
        "key",
        codec.bytes_to_hex("value").alias("value_hex"),
        reason.alias("reason"),
    ).where(F.col("reason").isNotNull())
    return one_per_position(flagged)


def latest_count_per_key(topic: DataFrame) -> DataFrame:
    """Most recent valid count per key (time, then partition, then offset).

    ``rank = 1`` over each key lets Spark keep only the best row per key
    and task before the shuffle, so a hot key stays cheap.  Copies of a
    position are identical, so they need no separate dedupe here.
    """
    counts = decode_counts(topic).where(
        F.col("user_id").isNotNull() & (F.col("tweet_count") >= 0)
    )
    order = Window.partitionBy("user_id").orderBy(
        F.col("record_ts").desc(), F.col("partition").desc(), F.col("offset").desc()
    )
    return (
        counts.withColumn("_rank", F.row_number().over(order))
        .where(F.col("_rank") == 1)
        .select("user_id", "tweet_count", "record_ts")
    )


def encode_counts(counts: DataFrame, keep_window: bool = False) -> DataFrame:
    """Count-topic records ``key, value`` (8 bytes) from window counts.

    With ``keep_window`` the window start is kept so readers can tell
    windows apart; the published topic drops it.
    """
    cols = [F.col("user_id").alias("key")]
    if keep_window:
        cols.append(F.col("window_start"))
    cols.append(codec.long_to_bytes("tweet_count").alias("value"))
    return counts.select(*cols)


def audit_counts(windows: DataFrame, topic: DataFrame) -> DataFrame:
    """Published counts that don't agree with the windows of the log.

    ``windows`` has each ``user_id``'s window sizes as ``tweet_count``.  Each
    window is published once with its final size, and once at most with every
    smaller count on the way.  Returned are the pairs ``user_id, tweet_count``
    that were published less often than windows ended there, or more often than
    windows got there, with those numbers.
    """
    published = read_count_feed(topic).where("user_id IS NOT NULL AND tweet_count > 0")
    count = lambda a, b: [F.lit(a).cast("bigint").alias("n_final"), F.lit(b).cast("bigint").alias("n_published")]
    pairs = windows.select("user_id", "tweet_count", *count(1, 0)).unionByName(
        published.select("user_id", "tweet_count", *count(0, 1))
    )
    pairs = pairs.groupBy("user_id", "tweet_count").agg(
        F.sum("n_final").alias("n_final"), F.sum("n_published").alias("n_published")
    )
    at_least = Window.partitionBy("user_id").orderBy(F.desc("tweet_count")).rowsBetween(Window.unboundedPreceding, 0)
    return (
        pairs.withColumn("n_reached", F.sum("n_final").over(at_least))
        .where("n_published < n_final OR n_published > n_reached")
        .select("user_id", "tweet_count", "n_final", "n_reached", "n_published")
    )
