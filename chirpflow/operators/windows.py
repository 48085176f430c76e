"""Counting posts in tumbling windows, with and without the lateness rule.

Counts go through two aggregations: one row per log position (copies
removed), then the count per group.  Both are hash aggregates with a
map-side partial step, so a hot user or a hot window is combined before
the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chirpflow.functions import message as msg
from chirpflow.functions import times
from chirpflow.operators import lateness
from chirpflow.operators.evaluate import derive
from chirpflow.operators.positions import one_per_position


def keyed_windows(
    log: DataFrame,
    size_seconds: int = times.WINDOW_SECONDS,
    default_user: str = msg.UNKNOWN_USER,
) -> DataFrame:
    """``partition, offset, record_ts, user_id, window_start`` per record."""
    keyed = log.select(
        "partition",
        "offset",
        "record_ts",
        msg.counting_key(msg.message("value"), default_user).alias("user_id"),
    )
    return one_per_position(keyed).withColumn(
        "window_start", times.window_start("record_ts", size_seconds)
    )


def count_windows(
    keyed: DataFrame, size_seconds: int = times.WINDOW_SECONDS, by: str = "user_id"
) -> DataFrame:
    """``<by>, window_start, window_end, tweet_count`` from keyed records."""
    return (
        keyed.groupBy(by, "window_start")
        .agg(F.count(F.lit(1)).alias("tweet_count"))
        .select(
            by,
            "window_start",
            times.shift("window_start", size_seconds).alias("window_end"),
            "tweet_count",
        )
    )


def window_counts(log: DataFrame, size_seconds: int = times.WINDOW_SECONDS) -> DataFrame:
    """Posts per counting key and window; every record counts, however late."""
    return count_windows(keyed_windows(log, size_seconds), size_seconds)


def lateness_of_records(
    log: DataFrame,
    size_seconds: int = times.WINDOW_SECONDS,
    grace_seconds: int = 0,
    block_size: int = lateness.DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Keyed records with ``window_start, window_end, stream_time, late``."""
    keyed = log.select(
        "partition",
        "offset",
        "record_ts",
        msg.counting_key(msg.message("value")).alias("user_id"),
    )
    return lateness.with_lateness(
        one_per_position(keyed), size_seconds, grace_seconds, block_size
    )


def admitted_records(
    log: DataFrame,
    size_seconds: int = times.WINDOW_SECONDS,
    grace_seconds: int = 0,
    block_size: int = lateness.DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Records that arrive while their window (plus grace) is still open."""
    return lateness_of_records(log, size_seconds, grace_seconds, block_size).where(~F.col("late"))


def late_records(
    log: DataFrame,
    size_seconds: int = times.WINDOW_SECONDS,
    grace_seconds: int = 0,
    block_size: int = lateness.DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Records dropped as late, with their window end and the stream time."""
    timed = log.select("partition", "offset", "record_ts")
    return (
        lateness.with_lateness(one_per_position(timed), size_seconds, grace_seconds, block_size)
        .where(F.col("late"))
        .select("partition", "offset", "record_ts", "window_end", "stream_time")
    )


def admitted_window_counts(
    log: DataFrame,
    size_seconds: int = times.WINDOW_SECONDS,
    grace_seconds: int = 0,
    block_size: int = lateness.DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Posts per counting key and window, late records left out."""
    return count_windows(
        admitted_records(log, size_seconds, grace_seconds, block_size), size_seconds
    )


def running_counts(
    admitted: DataFrame, block_size: int = lateness.DEFAULT_BLOCK_SIZE
) -> DataFrame:
    """Running count per (user, window) after each admitted record.

    Records are counted in ``(partition, offset)`` order.  A single user
    can flood one window, so the count is computed in two levels: records
    are numbered inside pieces of one partition and at most ``block_size``
    offsets, and a small table with one row per (user, window, piece) adds
    the records of all earlier pieces.
    """
    keys = ["user_id", "window_start"]
    piece = [*keys, "partition", "_block"]
    # One shuffle by piece feeds both the numbering and the piece table, so
    # the admitted records are computed once.
    blocked = admitted.withColumn(
        "_block", F.expr(f"`offset` div {int(block_size)}")
    ).repartition(*piece)
    numbered = blocked.select(
        "partition",
        "offset",
        "user_id",
        "window_start",
        "_block",
        F.row_number().over(Window.partitionBy(*piece).orderBy("offset")).alias("_n"),
        F.count(F.lit(1)).over(Window.partitionBy(*piece)).alias("_size"),
    )
    earlier = Window.partitionBy(*keys).orderBy("partition", "_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    bases = numbered.where(F.col("_n") == 1).select(
        *piece, F.coalesce(F.sum("_size").over(earlier), F.lit(0)).cast("bigint").alias("_base")
    )
    return numbered.join(bases, piece, "inner").select(
        "partition",
        "offset",
        "user_id",
        "window_start",
        (F.col("_base") + F.col("_n")).cast("bigint").alias("running_count"),
    )


def closed_windows(counts: DataFrame, log: DataFrame) -> DataFrame:
    """Counts whose window ended at or before the greatest record time of ``log``.

    The log's greatest time is an uncorrelated scalar subquery, computed
    once and compared as a constant.
    """
    newest = log.select(F.max("record_ts")).scalar()
    return counts.where(F.col("window_end") <= newest)


def busiest_windows(counts: DataFrame) -> DataFrame:
    """Each key's window or windows with its largest count, ties all kept.

    The per-key maximum is a partially aggregated ``groupBy``; a semi join
    on ``(user_id, tweet_count)`` keeps the windows that reach it.  Unlike a
    window over each key, this spreads a busy key's windows over tasks.
    """
    maxima = counts.groupBy("user_id").agg(F.max("tweet_count").alias("tweet_count"))
    return counts.join(maxima, ["user_id", "tweet_count"], "left_semi").select(
        "user_id", "window_start", "tweet_count"
    )


def user_activity(log: DataFrame, size_seconds: int = times.WINDOW_SECONDS) -> DataFrame:
    """Records, active windows, busiest window and first/last time per key."""
    per_window = keyed_windows(log, size_seconds).groupBy("user_id", "window_start").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("record_ts").alias("first_ts"),
        F.max("record_ts").alias("last_ts"),
    )
    return per_window.groupBy("user_id").agg(
        F.sum("n").cast("bigint").alias("n_records"),
        F.count(F.lit(1)).alias("n_windows"),
        F.max("n").alias("max_window_count"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


def users_per_window(log: DataFrame, size_seconds: int = times.WINDOW_SECONDS) -> DataFrame:
    """Records and distinct counting keys per window (two-step distinct)."""
    per_user = keyed_windows(log, size_seconds).groupBy("window_start", "user_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_user.groupBy("window_start").agg(
        F.sum("n").cast("bigint").alias("n_records"),
        F.count(F.lit(1)).alias("n_users"),
    )


def hashtag_window_counts(
    log: DataFrame, tag: str = "kafka", size_seconds: int = times.WINDOW_SECONDS
) -> DataFrame:
    """Per counting key and window, the records that pass the hashtag filter."""
    kept = derive(
        log,
        ["partition", "offset", "record_ts"],
        {"message": msg.message("value")},
        where=lambda r: msg.carries_hashtag(r["message"], tag),
    )
    keyed = one_per_position(
        kept.select(
            "partition", "offset", "record_ts", msg.counting_key("message").alias("user_id")
        )
    ).withColumn("window_start", times.window_start("record_ts", size_seconds))
    return count_windows(keyed, size_seconds)


def hashtag_share(
    log: DataFrame, tag: str = "kafka", size_seconds: int = times.WINDOW_SECONDS
) -> DataFrame:
    """Per window: all records, those passing the filter, and their share."""
    flagged = one_per_position(
        log.select(
            "partition",
            "offset",
            "record_ts",
            msg.carries_hashtag(msg.message("value"), tag).alias("kept"),
        )
    )
    return (
        flagged.groupBy(times.window_start("record_ts", size_seconds).alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.count_if(F.col("kept")).alias("n_kept"),
        )
        .withColumn("share", F.col("n_kept") / F.col("n_records"))
    )


def tag_window_counts(log: DataFrame, size_seconds: int = times.WINDOW_SECONDS) -> DataFrame:
    """Posts per hashtag value (the last ``hashtags`` field) and window."""
    tagged = derive(
        log,
        ["partition", "offset", "record_ts"],
        {"hashtags": msg.last_field(msg.message("value"), "hashtags")},
        where=lambda r: r["hashtags"].isNotNull(),
    )
    keyed = one_per_position(tagged).withColumn(
        "window_start", times.window_start("record_ts", size_seconds)
    )
    return count_windows(keyed, size_seconds, by="hashtags")


def health_per_hour(
    log: DataFrame,
    tag: str = "kafka",
    size_seconds: int = times.WINDOW_SECONDS,
    block_size: int = lateness.DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Per partition and UTC hour: records, rejects, filter passes, late records."""
    flagged = log.select(
        "partition",
        "offset",
        "record_ts",
        msg.message("value").alias("message"),
    ).select(
        "partition",
        "offset",
        "record_ts",
        F.col("message").isNull().alias("reject"),
        msg.carries_hashtag("message", tag).alias("kept"),
    )
    timed = lateness.with_lateness(one_per_position(flagged), size_seconds, 0, block_size)
    return timed.groupBy("partition", times.hour_start("record_ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.col("reject")).alias("n_rejects"),
        F.count_if(F.col("kept")).alias("n_kept"),
        F.count_if(F.col("late")).alias("n_late"),
    )


def late_rate_per_partition(
    log: DataFrame,
    size_seconds: int = times.WINDOW_SECONDS,
    block_size: int = lateness.DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Per partition: records, late records and the largest lateness in ms."""
    timed = lateness.with_lateness(
        one_per_position(log.select("partition", "offset", "record_ts")),
        size_seconds,
        0,
        block_size,
    )
    lateness_ms = F.floor(
        (F.unix_micros("stream_time") - F.unix_micros("record_ts")) / F.lit(1000)
    ).cast("bigint")
    return timed.groupBy("partition").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.col("late")).alias("n_late"),
        F.max(F.when(F.col("late"), lateness_ms)).alias("max_lateness_ms"),
    )


def late_drops_per_window(
    log: DataFrame,
    size_seconds: int = times.WINDOW_SECONDS,
    grace_seconds: int = 0,
    block_size: int = lateness.DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Per counting key and window, the records the lateness rule dropped."""
    timed = lateness_of_records(log, size_seconds, grace_seconds, block_size)
    return (
        timed.where(F.col("late"))
        .groupBy("user_id", "window_start", "window_end")
        .agg(F.count(F.lit(1)).alias("n_late"))
    )


def trending_tags(log: DataFrame, n: int = 10) -> DataFrame:
    """Per UTC hour, the ``n`` tags whose count rose most against the hour before.

    An hour's count is also entered, negated, in the hour after it, so that one
    sum gives every change; hours without the tag need no rows.
    """
    tagged = derive(
        log,
        ["partition", "offset", times.hour_start("record_ts").alias("hour_start")],
        {"tags": msg.tags(msg.last_field(msg.message("value"), "hashtags"))},
        where=lambda r: F.size(r["tags"]) > 0,
    )
    tagged = one_per_position(tagged).select("hour_start", F.explode("tags").alias("hashtag"))
    entry = lambda hour, count, change: F.struct(
        hour.alias("hour_start"), count.alias("tweet_count"), change.alias("change")
    )
    hour, n_posts = F.col("hour_start"), F.col("n")
    entries = tagged.groupBy("hour_start", "hashtag").agg(F.count(F.lit(1)).alias("n")).select(
        "hashtag",
        F.inline(F.array(entry(hour, n_posts, n_posts), entry(times.shift(hour, 3600), F.lit(0).cast("bigint"), -n_posts))),
    )
    changes = entries.groupBy("hour_start", "hashtag").agg(
        F.sum("tweet_count").alias("tweet_count"), F.sum("change").alias("rise")
    )
    order = Window.partitionBy("hour_start").orderBy(F.desc("rise"), "hashtag")
    return (
        changes.where("rise > 0")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= n)
        .select("hour_start", "rank", "hashtag", "tweet_count", "rise")
    )


def exact_and_watermark_counts(
    log: DataFrame,
    landings: DataFrame,
    delay_seconds: int = 60,
    size_seconds: int = times.WINDOW_SECONDS,
    span: int = 1 << 40,
    block_size: int = lateness.DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Counts per key and window under the per-record rule and under a global watermark.

    ``exact_count`` leaves out what each partition's own clock makes late.
    ``watermark_count`` leaves out records whose window ended ``delay_seconds``
    or more before the greatest time that landed earlier in any partition.
    Records land at their first landing; one that isn't in ``landings`` is
    counted and moves no clock.

    The global clock is a running maximum over all landings.  It is taken in
    blocks of landing numbers, over the blocks of a ``span`` of numbers, and
    over the spans, of which there can't be many.
    """
    first = landings.groupBy("partition", "offset").agg(F.min("landing_seq").alias("landing"))
    place = F.expr(f"landing div {span}")
    earlier = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    clocks = (
        log.select("partition", "offset", "record_ts").join(first, ["partition", "offset"])
        .groupBy(place.alias("partition")).agg(F.max("record_ts").alias("greatest"))
        .select("partition", F.max("greatest").over(earlier).alias("clock"))
    )
    # What never landed has spans of its own, below zero, and no time.
    apart = -1 - F.pmod(F.xxhash64("partition", "offset"), F.lit(span))
    records = lateness_of_records(log, size_seconds, 0, block_size).join(first, ["partition", "offset"], "left")
    marked = lateness.with_stream_time(
        records.select(
            F.coalesce(place, apart).alias("partition"), F.coalesce("landing", F.lit(0)).alias("offset"),
            F.when(F.col("landing").isNotNull(), F.col("record_ts")).alias("record_ts"),
            "user_id", "window_start", "window_end", "late",
        ),
        block_size,
        clocks,
    ).withColumn("behind", lateness.is_late(F.col("window_end"), "stream_time", delay_seconds))
    return marked.groupBy("user_id", "window_start").agg(
        F.count_if(~F.col("late")).alias("exact_count"), F.count_if(~F.col("behind")).alias("watermark_count")
    )
