"""The reading jobs as checkpointed Structured Streaming queries.

Every job reads the log as a stream and keeps its own position in its
checkpoint, so a restart resumes where it stopped.  Jobs that write more
than one table, or keep state of their own, use ``foreachBatch`` and write
each micro-batch to ``query=<q>/batch_id=<n>``, replacing it.  ``<q>`` is
derived from the checkpoint location, so a batch replayed after a failure
overwrites its own output, while another job writing the same folder (a
new checkpoint) never touches it.

* ``copy_records``         scan the log into a folder (declared schema)
* ``filter_job``           forward records carrying a hashtag
* ``decode_job``           field table plus reject table
* ``archive_job``          append valid documents, never twice per position
* ``count_job``            windowed counts under the per-record lateness rule
* ``watermark_count_job``  windowed counts under Spark's global watermark

``source`` is a log folder (or one Parquet file) read as a file stream, or
any streaming DataFrame in the log schema, such as a Kafka topic mapped by
``sources.log_folder.kafka_records``.

Jobs that must not emit a record twice keep the positions they processed and
drop those that are delivered again.  Records may land in any order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow import schemas
from chirpflow.functions import codec
from chirpflow.functions import message as msg
from chirpflow.functions import times
from chirpflow.operators import count_feed, decode, lateness
from chirpflow.operators.positions import one_per_position
from chirpflow.sources.log_folder import read_log_stream
from chirpflow.sources.tables import NOTHING_THERE

BATCH_COLUMN = "batch_id"
QUERY_COLUMN = "query"


def _trigger_options(available_now: bool, interval: str | None) -> dict:
    if interval:
        return {"processingTime": interval}
    return {"availableNow": True} if available_now else {}


def _run(writer, available_now: bool = True, interval: str | None = None, wait: bool = True):
    """Start a stream writer; with ``availableNow`` wait until the input is drained."""
    query = writer.trigger(**_trigger_options(available_now, interval)).start()
    if wait and available_now and not interval:
        query.awaitTermination()
    return query


def query_tag(checkpoint: str) -> str:
    """Stable name of the query that owns ``checkpoint``."""
    return "q" + hashlib.sha1(checkpoint.rstrip("/").encode()).hexdigest()[:16]


def batch_folder(root: str, tag: str, batch_id: int) -> str:
    """Output folder of one micro-batch of query ``tag``."""
    return f"{root.rstrip('/')}/{QUERY_COLUMN}={tag}/{BATCH_COLUMN}={batch_id}"


def _write_batch(df: DataFrame, root: str, tag: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_folder(root, tag, batch_id))


def _emit(df: DataFrame, target, tag: str, batch_id: int) -> None:
    """Hand a batch's output to a publish function, or write it to a folder."""
    if callable(target):
        target(df, batch_id)
    else:
        _write_batch(df, target, tag, batch_id)


def _read_batches(spark: SparkSession, root: str) -> DataFrame | None:
    """Everything written under ``root`` by any query, or None if nothing is."""
    try:
        return spark.read.parquet(root)
    except AnalysisException as error:
        if error.getCondition() not in NOTHING_THERE:
            raise
        return None


def _earlier(df: DataFrame, tag: str, batch_id: int) -> DataFrame:
    """Rows not written by batch ``batch_id`` (or later) of query ``tag``."""
    own = (F.col(QUERY_COLUMN) == F.lit(tag)) & (F.col(BATCH_COLUMN) >= batch_id)
    return df.where(~own)


def _foreach_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
    wait: bool = True,
):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    return _run(writer, available_now, interval, wait)


class _BatchState:
    """Tables a ``foreachBatch`` job keeps, with one folder per micro-batch."""

    def __init__(self, root: str, owner: str):
        self.root = root.rstrip("/")
        self.owner = owner

    def earlier(self, session: SparkSession, name: str, batch_id: int) -> DataFrame | None:
        """Rows of table ``name`` from this query's batches before ``batch_id``."""
        rows = _read_batches(session, f"{self.root}/{name}")
        if rows is None or QUERY_COLUMN not in rows.columns:
            return None
        own = (F.col(QUERY_COLUMN) == F.lit(self.owner)) & (F.col(BATCH_COLUMN) < batch_id)
        return rows.where(own).drop(QUERY_COLUMN)

    def write(self, df: DataFrame, name: str, batch_id: int) -> DataFrame:
        """Write table ``name`` for ``batch_id`` and read it back."""
        folder = batch_folder(f"{self.root}/{name}", self.owner, batch_id)
        df.write.mode("overwrite").parquet(folder)
        return df.sparkSession.read.schema(df.schema).parquet(folder)


def _without(rows: DataFrame, done: DataFrame | None) -> DataFrame:
    """``rows`` at positions that ``done`` lacks.

    Only positions between the smallest and greatest offset of ``rows`` are
    read; tables of positions are written in order, so others are skipped by
    their Parquet statistics.
    """
    if done is None:
        return rows
    low, high = rows.agg(F.min("offset"), F.max("offset")).first()
    if low is None:
        return rows
    near = done.where(F.col("offset").between(low, high)).select("partition", "offset")
    return rows.join(near, ["partition", "offset"], "left_anti")


def _positions(rows: DataFrame) -> DataFrame:
    return rows.select("partition", "offset").distinct().sortWithinPartitions("partition", "offset")


def _state_root(state: str | None, checkpoint: str) -> str:
    return state or f"{checkpoint.rstrip('/')}-state"


def copy_records(
    spark: SparkSession,
    source: str | DataFrame,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
    wait: bool = True,
):
    """Scan a log as a stream, with its declared schema, into a Parquet folder.

    The file sink commits each batch atomically through its own log, so a
    restart neither loses nor repeats records.
    """
    stream = read_log_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
    )
    return _run(writer, available_now, interval, wait)


def read_copied_records(spark: SparkSession, sink: str) -> DataFrame:
    """Records copied by ``copy_records``, one row per log position."""
    return one_per_position(spark.read.schema(schemas.RECORDS).parquet(sink))


def filter_job(
    spark: SparkSession,
    source: str | DataFrame,
    sink: str | Callable[[DataFrame, int], None],
    checkpoint: str,
    tag: str = "kafka",
    available_now: bool = True,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
    wait: bool = True,
    state: str | None = None,
):
    """Forward records whose message carries ``hashtags=<tag>`` to a log folder.

    Keys and values pass unchanged, and every position is forwarded once.
    ``sink`` is a folder, or a publish function called with each batch's
    records and id (for example ``sources.log_folder.kafka_publisher``).
    ``state`` (default: beside the checkpoint) holds the processed positions.
    """
    stream = read_log_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    owner = query_tag(checkpoint)
    kept = _BatchState(_state_root(state, checkpoint), owner)

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = _without(batch, kept.earlier(batch.sparkSession, "positions", batch_id)).persist()
        _emit(decode.filter_hashtag(fresh, tag), sink, owner, batch_id)
        kept.write(_positions(fresh), "positions", batch_id)
        fresh.unpersist()

    return _foreach_batch(stream, handle, checkpoint, available_now, interval, wait)


def decode_job(
    spark: SparkSession,
    source: str | DataFrame,
    fields_sink: str,
    rejects_sink: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
    wait: bool = True,
    state: str | None = None,
):
    """Split every message into field rows and set records without one aside.

    Each position is decoded once; ``state`` (default: beside the
    checkpoint) holds the processed positions.
    """
    stream = read_log_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    owner = query_tag(checkpoint)
    kept = _BatchState(_state_root(state, checkpoint), owner)

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = _without(batch, kept.earlier(batch.sparkSession, "positions", batch_id)).persist()
        _write_batch(decode.explode_fields(fresh), fields_sink, owner, batch_id)
        _write_batch(decode.malformed_records(fresh), rejects_sink, owner, batch_id)
        kept.write(_positions(fresh), "positions", batch_id)
        fresh.unpersist()

    return _foreach_batch(stream, handle, checkpoint, available_now, interval, wait)


def archive_job(
    spark: SparkSession,
    source: str | DataFrame,
    archive: str | Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
    wait: bool = True,
    state: str | None = None,
):
    """Append one document per valid record; never a second one per position.

    Each batch is anti-joined with the documents already stored, so a record
    delivered again, in a later batch or after a restart, is not stored
    twice.  Only stored documents inside the batch's offset range are read;
    every batch is written sorted by position, so that Parquet statistics
    skip the others.  A replayed batch replaces its own earlier output.

    ``archive`` is a folder, or a store function called with each batch's
    ``partition, offset, doc`` and id.  What such a store holds isn't read, so
    the job keeps the stored positions under ``state`` (default: beside the
    checkpoint); a batch that failed half way is handed over again.
    """
    stream = read_log_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    owner = query_tag(checkpoint)
    kept = _BatchState(_state_root(state, checkpoint), owner)

    def hand_over(batch: DataFrame, batch_id: int) -> None:
        stored = kept.earlier(batch.sparkSession, "positions", batch_id)
        docs = _without(decode.valid_documents(batch), stored).persist()
        archive(docs, batch_id)
        kept.write(_positions(docs), "positions", batch_id)
        docs.unpersist()

    def handle(batch: DataFrame, batch_id: int) -> None:
        docs = decode.valid_documents(batch)
        stored = _read_batches(batch.sparkSession, archive)
        if stored is not None:
            docs = _without(docs, _earlier(stored, owner, batch_id))
        _write_batch(docs.sortWithinPartitions("partition", "offset"), archive, owner, batch_id)

    handler = hand_over if callable(archive) else handle
    return _foreach_batch(stream, handler, checkpoint, available_now, interval, wait)


def read_archive_folder(spark: SparkSession, archive: str) -> DataFrame:
    """Documents written by ``archive_job``."""
    return spark.read.parquet(archive).select("partition", "offset", "doc")


def count_job(
    spark: SparkSession,
    source: str | DataFrame,
    feed: str | Callable[[DataFrame, int], None],
    state: str,
    checkpoint: str,
    size_seconds: int = times.WINDOW_SECONDS,
    grace_seconds: int = 0,
    block_size: int = lateness.DEFAULT_BLOCK_SIZE,
    available_now: bool = True,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
    wait: bool = True,
):
    """Count posts per user and window, dropping late records record by record.

    The result doesn't depend on the order in which records land.  A batch that
    brings offsets below others already counted can make those records late, so
    lateness is worked out again from the lowest new offset of each partition,
    and windows change by the difference.  In offset order nothing is repeated.
    Every changed count, 0 included, is published as a ``(user, 8-byte count)``
    record with the window removed, to the ``feed`` folder or through a publish
    function called with each batch's ``key, value`` rows and id.

    Tables under ``state``, written per batch:

    * ``records``  position, time and user of each processed record
    * ``extents``  per log partition: offsets from and to, greatest record time
    * ``counts``   new totals of the windows the batch changed
    """
    stream = read_log_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    owner = query_tag(checkpoint)
    kept = _BatchState(state, owner)
    columns = ["partition", "offset", "record_ts", "user_id"]
    window = ["user_id", "window_start"]

    def repeated_part(session: SparkSession, records: DataFrame, new: DataFrame, batch_id: int):
        """Counted records from each lowest new offset on, and the clocks before it."""
        lowest = F.broadcast(new.groupBy("partition").agg(F.min("offset").alias("lowest")))
        extents = kept.earlier(session, "extents", batch_id).join(lowest, "partition")
        clocks = extents.where("to < lowest").select("partition", "clock")
        reached = extents.where("to >= lowest").select(BATCH_COLUMN).distinct().collect()
        old = records.where(F.col(BATCH_COLUMN).isin([row[0] for row in reached])).join(lowest, "partition")
        clocks = clocks.unionByName(
            old.where("offset < lowest").select("partition", F.col("record_ts").alias("clock"))
        )
        clocks = clocks.groupBy("partition").agg(F.max("clock").alias("clock"))
        return old.where("offset >= lowest").select(*columns), clocks

    def admitted(records: DataFrame, clocks: DataFrame | None, sign: int) -> DataFrame:
        timed = lateness.with_lateness(records, size_seconds, grace_seconds, block_size, clocks)
        return timed.where(~F.col("late")).groupBy(*window).agg((sign * F.count("*")).alias("change"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        user = msg.counting_key(msg.message("value")).alias("user_id")
        keyed = one_per_position(batch.select("partition", "offset", "record_ts", user)).persist()
        records = kept.earlier(session, "records", batch_id)
        new = kept.write(
            _without(keyed, records).select(*columns).sortWithinPartitions("partition", "offset"), "records", batch_id
        )
        if records is None:
            changes = admitted(new, None, 1)
        else:
            again, clocks = repeated_part(session, records, new, batch_id)
            changes = admitted(new.unionByName(again), clocks, 1).unionByName(admitted(again, clocks, -1))
            changes = changes.groupBy(*window).agg(F.sum("change").alias("change")).where("change <> 0")
        changes = changes.persist()
        counts = kept.earlier(session, "counts", batch_id)
        if counts is None:
            totals = changes.withColumnRenamed("change", "tweet_count")
        else:
            first, last = changes.agg(F.min("window_start"), F.max("window_start")).first()
            counts = counts.where(F.col("window_start").between(first, last))
            before = counts.groupBy(*window).agg(F.max_by("tweet_count", BATCH_COLUMN).alias("before"))
            total = F.coalesce("before", F.lit(0)) + F.col("change")
            totals = changes.join(before, window, "left").select(*window, total.alias("tweet_count"))
        written = kept.write(totals.sortWithinPartitions("window_start"), "counts", batch_id)
        extents = new.groupBy("partition").agg(
            F.min("offset").alias("from"), F.max("offset").alias("to"), F.max("record_ts").alias("clock")
        )
        kept.write(extents, "extents", batch_id)
        _emit(count_feed.encode_counts(written), feed, owner, batch_id)
        changes.unpersist()
        keyed.unpersist()

    return _foreach_batch(stream, handle, checkpoint, available_now, interval, wait)


def read_count_updates(spark: SparkSession, feed: str) -> DataFrame:
    """Published count updates decoded: ``batch_id, user_id, tweet_count``."""
    return spark.read.parquet(feed).select(
        F.col(BATCH_COLUMN).cast("bigint").alias(BATCH_COLUMN),
        F.col("key").alias("user_id"),
        codec.bytes_to_long("value").alias("tweet_count"),
    )


def read_window_updates(spark: SparkSession, state: str) -> DataFrame:
    """Window counts changed by each batch of ``count_job``, with the window."""
    return (
        spark.read.parquet(f"{state}/counts")
        .select(
            F.col(BATCH_COLUMN).cast("bigint").alias(BATCH_COLUMN),
            "user_id",
            "window_start",
            "tweet_count",
        )
    )


def watermark_count_job(
    spark: SparkSession,
    source: str | DataFrame,
    sink: str,
    checkpoint: str,
    size_seconds: int = times.WINDOW_SECONDS,
    delay: str = "0 seconds",
    output_mode: str = "update",
    available_now: bool = True,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
    wait: bool = True,
):
    """Windowed counts kept up to date with Spark's global event-time watermark.

    The watermark trails the greatest record time seen by ``delay``; Spark
    drops records for windows behind it and evicts their state.  It moves
    only between micro-batches, drops records one batch after it has moved,
    and is global to the stream, so it admits
    some records the per-record rule of ``count_job`` would drop, and
    results can depend on how the input was cut into batches.  Copies of a
    position are removed while the watermark still holds them.

    ``output_mode="update"`` writes every changed count per batch;
    ``"append"`` writes one final count per window once the watermark has
    passed its end, so windows still open when the input ends are not
    written.
    """
    stream = read_log_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    keyed = (
        stream.select(
            "partition",
            "offset",
            "record_ts",
            msg.counting_key(msg.message("value")).alias("user_id"),
        )
        .withWatermark("record_ts", delay)
        .dropDuplicatesWithinWatermark(["partition", "offset"])
    )
    counts = keyed.groupBy(F.window("record_ts", f"{size_seconds} seconds"), "user_id").agg(
        F.count(F.lit(1)).alias("tweet_count")
    )
    updates = counts.select(
        "user_id",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "tweet_count",
    )

    owner = query_tag(checkpoint)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, sink, owner, batch_id)

    writer = (
        updates.writeStream.outputMode(output_mode)
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
    )
    return _run(writer, available_now, interval, wait)


def latest_window_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Last count written for each (user, window) by a windowed count job."""
    updates = spark.read.parquet(sink)
    return updates.groupBy("user_id", "window_start").agg(
        F.max("window_end").alias("window_end"),
        F.max_by("tweet_count", F.col(BATCH_COLUMN)).alias("tweet_count"),
    )
