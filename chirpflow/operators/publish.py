"""Publishing structured posts as keyed log records.

The message format escapes nothing, so a quote cuts the message short, a
``;`` cuts a field short and a line break makes the record unreadable.
``quarantine_reasons`` finds posts that would not survive; ``encode_tweets``
writes the format exactly, for compatibility with existing readers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chirpflow.functions import message as msg
from chirpflow.functions import times
from chirpflow.operators.evaluate import derive

TEXT_FIELDS = ("user_id", "tweet_text", "hashtags")

# Default number of partitions of a published log.
DEFAULT_LOG_PARTITIONS = 8

# Rows per numbering chunk when offsets are assigned.
DEFAULT_ROWS_PER_CHUNK = 1 << 20


def encode_tweets(tweets: DataFrame) -> DataFrame:
    """``tweet_id, key, value`` for every post, repeats kept.

    ``key`` is the user id; ``value`` is the envelope around the four
    fields in fixed order.  A missing creation time is replaced by the
    publish time, as a producer stamping ``now`` would.
    """
    created = F.coalesce(F.col("created_at"), F.current_timestamp())
    body = msg.message_body(
        F.col("user_id"), times.iso_utc_text(created), F.col("tweet_text"), F.col("hashtags")
    )
    return tweets.select(
        "tweet_id", F.col("user_id").alias("key"), msg.envelope(body).alias("value")
    )


def round_trip(tweets: DataFrame) -> DataFrame:
    """Publish every post, decode it back, and list the fields that do not survive.

    ``decoded`` says whether the published record reads back as a valid
    document; ``lost`` holds, sorted, the fields among ``hashtags``,
    ``timestamp``, ``tweet_text`` and ``user_id`` whose decoded value
    differs from the post's value (the published text for ``timestamp``),
    a null counting as different from the text ``null``.  Repeated rows
    stay repeated.
    """
    created = F.coalesce(F.col("created_at"), F.current_timestamp())
    stamped = tweets.select(
        "tweet_id", "user_id", "tweet_text", "hashtags", times.iso_utc_text(created).alias("_ts")
    )
    body = msg.message_body(F.col("user_id"), F.col("_ts"), F.col("tweet_text"), F.col("hashtags"))
    parsed = derive(
        stamped,
        ["tweet_id", "user_id", "tweet_text", "hashtags", "_ts"],
        {"kv": msg.pairs(msg.message(msg.envelope(body)))},
    )
    doc = msg.document(F.col("kv"))
    checks = [
        ("hashtags", F.col("hashtags")),
        ("timestamp", F.col("_ts")),
        ("tweet_text", F.col("tweet_text")),
        ("user_id", F.col("user_id")),
    ]
    lost = F.filter(
        F.array(*[F.when(~doc[name].eqNullSafe(original), F.lit(name)) for name, original in checks]),
        lambda x: x.isNotNull(),
    )
    decoded = F.coalesce(msg.pairs_have_fields(F.col("kv")), F.lit(False))
    return parsed.select("tweet_id", decoded.alias("decoded"), lost.alias("lost"))


def _any_text(test) -> Column:
    result = F.lit(False)
    for name in TEXT_FIELDS:
        result = result | F.coalesce(test(F.col(name)), F.lit(False))
    return result


def _reasons() -> Column:
    """Why the message format would damage a post; empty if it wouldn't."""
    null_field = F.lit(False)
    for name in ("user_id", "created_at", "tweet_text", "hashtags"):
        null_field = null_field | F.col(name).isNull()
    edge = "[\\x00-\\x20]"
    checks = [
        ("line_break", _any_text(lambda c: c.rlike("[\\n\\r]"))),
        ("null_field", null_field),
        ("padding", _any_text(lambda c: c.rlike(f"^{edge}|{edge}\\z"))),
        ("quote", _any_text(lambda c: c.contains('"'))),
        ("separator", _any_text(lambda c: c.contains(";"))),
    ]
    return F.filter(
        F.array(*[F.when(test, F.lit(name)) for name, test in checks]),
        lambda r: r.isNotNull(),
    )


def quarantine_reasons(tweets: DataFrame) -> DataFrame:
    """``tweet_id, reasons`` for posts the message format would damage.

    Reasons, sorted: ``line_break``, ``null_field``, ``padding``,
    ``quote``, ``separator``.  Repeated rows stay repeated.
    """
    return tweets.select("tweet_id", _reasons().alias("reasons")).where(F.size("reasons") > 0)


def publishable(tweets: DataFrame) -> DataFrame:
    """Versions of posts with no quarantine reason of their own."""
    return tweets.where(F.size(_reasons()) == 0)


def latest_tweets(tweets: DataFrame) -> DataFrame:
    """One row per ``tweet_id``: the latest version of the post.

    Greatest ``created_at`` (null lowest), then the smallest text, tags and
    user, nulls first.  ``rank = 1`` lets Spark cut each id to its best row
    before the shuffle.
    """
    order = Window.partitionBy("tweet_id").orderBy(
        F.col("created_at").desc_nulls_last(),
        F.col("tweet_text").asc_nulls_first(),
        F.col("hashtags").asc_nulls_first(),
        F.col("user_id").asc_nulls_first(),
    )
    return (
        tweets.withColumn("_rank", F.row_number().over(order))
        .where(F.col("_rank") == 1)
        .select("tweet_id", "user_id", "created_at", "tweet_text", "hashtags")
    )


def log_partition(key: Column, fallback: Column, partitions: int) -> Column:
    """Log partition of a record: by key hash, so one key stays in one partition.

    Records without a key are spread by ``fallback``.
    """
    return F.pmod(F.coalesce(F.xxhash64(key), F.xxhash64(fallback)), F.lit(partitions)).cast("int")


def assign_positions(
    records: DataFrame,
    partitions: int = DEFAULT_LOG_PARTITIONS,
    order_by: tuple[str, ...] = ("tweet_id",),
    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
    first_offsets: DataFrame | None = None,
) -> DataFrame:
    """Give records a log ``partition``, dense ``offset`` s and a ``record_ts``.

    Offsets are numbered in two levels so no log partition is numbered by a
    single task, however large it is: each partition is cut into chunks of
    about ``rows_per_chunk`` rows (by hash of the row), each chunk is
    numbered by a window ordered by ``order_by``, and a small per-chunk
    table of counts gives every chunk its first offset.  Within a chunk,
    offsets follow ``order_by``.  ``first_offsets`` (``partition,
    first_offset``) continues an existing log.
    """
    order_cols = [F.col(c) for c in order_by]
    placed = records.withColumn(
        "partition", log_partition(F.col("key"), F.struct(*order_cols), partitions)
    )
    # One row per log partition: bounded by ``partitions``, so broadcast.
    chunking = placed.groupBy("partition").agg(
        F.greatest(
            F.lit(1), F.ceil(F.count(F.lit(1)) / F.lit(rows_per_chunk))
        ).cast("long").alias("_chunks")
    )
    placed = placed.join(F.broadcast(chunking), "partition").withColumn(
        "_chunk", F.pmod(F.xxhash64(*order_cols, F.col("value")), F.col("_chunks"))
    )

    sizes = placed.groupBy("partition", "_chunk").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy("partition").orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    bases = sizes.select(
        "partition",
        "_chunk",
        F.coalesce(F.sum("_size").over(earlier), F.lit(0)).cast("bigint").alias("_base"),
    )
    if first_offsets is not None:
        bases = bases.join(F.broadcast(first_offsets), "partition", "left").select(
            "partition",
            "_chunk",
            (F.col("_base") + F.coalesce(F.col("first_offset"), F.lit(0))).alias("_base"),
        )
    in_chunk = Window.partitionBy("partition", "_chunk").orderBy(*order_cols, F.col("value"))
    numbered = placed.withColumn("_n", F.row_number().over(in_chunk))
    return (
        numbered.join(bases, ["partition", "_chunk"], "inner")
        .withColumn("offset", (F.col("_base") + F.col("_n") - 1).cast("bigint"))
        .withColumn("record_ts", F.current_timestamp())
        .drop("_chunk", "_chunks", "_n", "_base")
    )
