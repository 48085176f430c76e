"""Log folders: Parquet datasets of records, read as streams and written by jobs.

A log folder plays the part of a topic when no broker is at hand: each
record has ``partition, offset, record_ts, key, value``.  The same jobs read
a Kafka topic through ``kafka_records`` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow import schemas


def stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """``(folder, file glob)`` to stream ``path``, a Parquet folder or one file.

    File streams watch folders; a single file is streamed as its folder with
    a glob that matches only that file.
    """
    clean = path.rstrip("/")
    location = spark._jvm.org.apache.hadoop.fs.Path(clean)
    files = location.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if files.exists(location) and files.getFileStatus(location).isFile():
        folder, _, name = clean.rpartition("/")
        return folder or ".", name
    return clean, None


def read_log_stream(
    spark: SparkSession,
    path: str | DataFrame,
    schema: str = schemas.RECORDS,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the records of a log folder (or file) with its declared schema.

    A streaming DataFrame passed instead of a path (for example
    ``kafka_records(spark.readStream, ...)``) is returned as it is.
    """
    if isinstance(path, DataFrame):
        return path
    folder, glob = stream_location(spark, path)
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def from_kafka_columns(raw: DataFrame) -> DataFrame:
    """Kafka source rows (binary key and value) in the log schema.

    Bytes that are not UTF-8 are read as U+FFFD.
    """
    as_text = lambda name: F.make_valid_utf8(F.col(name).cast("string")).alias(name)
    return raw.select(
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"),
        F.col("timestamp").alias("record_ts"),
        as_text("key"),
        as_text("value"),
    )


def kafka_records(
    reader, servers: str, topic: str, starting: str = "earliest", max_offsets_per_trigger: int | None = None
) -> DataFrame:
    """A Kafka topic in the log schema (needs the Kafka connector on the classpath).

    ``reader`` is ``spark.read`` or ``spark.readStream``; a streaming job
    keeps its own position through its checkpoint, starting at the earliest
    record, and reads at most ``max_offsets_per_trigger`` records at a time.
    """
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return from_kafka_columns(reader.load())


def kafka_sink_columns(records: DataFrame) -> DataFrame:
    """Records as the Kafka sink expects them: string ``key`` and ``value``.

    Binary values (such as encoded counts) pass as they are.
    """
    return records.select(F.col("key").cast("string").alias("key"), F.col("value"))


def kafka_publisher(servers: str, topic: str):
    """A per-batch publish function that writes ``key, value`` rows to a topic.

    Jobs that accept a publish function call it with each micro-batch's
    output and the batch id; Kafka delivery is at least once.
    """

    def publish(rows: DataFrame, batch_id: int) -> None:
        (
            kafka_sink_columns(rows)
            .write.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("topic", topic)
            .save()
        )

    return publish


def write_log(
    records: DataFrame, path: str, mode: str = "append", offsets_per_file: int = 1 << 20
) -> None:
    """Write records to a log folder, one folder per log partition.

    Each file holds whole ranges of ``offsets_per_file`` offsets, in order, so
    several tasks write a long partition.
    """
    (
        records.select("partition", "offset", "record_ts", "key", "value")
        .repartition("partition", F.floor(F.col("offset") / offsets_per_file))
        .sortWithinPartitions("partition", "offset")
        .write.mode(mode)
        .partitionBy("partition")
        .parquet(path)
    )


def read_log_folder(spark: SparkSession, path: str) -> DataFrame:
    """A log folder written by ``write_log``, in the log schema."""
    return spark.read.parquet(path).select(
        F.col("partition").cast("int"),
        F.col("offset").cast("bigint"),
        "record_ts",
        "key",
        "value",
    )
