"""Column mapping at the edges: Kafka rows, log folders, table reads."""

import datetime as dt

from pyspark.sql import functions as F

from chirpflow.sources import log_folder, tables


def test_kafka_rows_map_to_the_log_schema(spark):
    # Rows shaped like the Kafka source's output, made up for the test.
    raw = spark.createDataFrame(
        [(b"u1", b'{"message":"user_id=u1"}', "posts", 3, 17, dt.datetime(2026, 3, 2, 8, 0), 0)],
        "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
        "timestamp TIMESTAMP, timestampType INT",
    )
    records = log_folder.from_kafka_columns(raw)
    assert records.columns == ["partition", "offset", "record_ts", "key", "value"]
    row = records.first()
    assert (row["partition"], row["offset"], row["key"]) == (3, 17, "u1")
    assert row["value"] == '{"message":"user_id=u1"}'


def test_bytes_that_are_no_text_are_replaced(spark):
    raw = spark.sql(
        "SELECT X'61FF' AS key, X'C3A9C3' AS value, 0 AS partition, 1L AS offset, current_timestamp() AS timestamp"
    )
    row = log_folder.from_kafka_columns(raw).first()
    assert (row["key"], row["value"]) == ("a\ufffd", "\u00e9\ufffd")


def test_log_folder_round_trip(spark, tmp_path, data_root):
    log = tables.read_log(spark, f"{data_root}/sf0.001")
    path = str(tmp_path / "log")
    log_folder.write_log(log, path)
    back = log_folder.read_log_folder(spark, path)
    assert back.schema.simpleString() == log.schema.simpleString()
    assert back.exceptAll(log).count() == 0 and log.exceptAll(back).count() == 0


def test_a_long_log_partition_is_written_as_several_files_in_offset_order(spark, tmp_path):
    log = spark.range(1000).select(
        F.lit(0).alias("partition"), F.col("id").alias("offset"), F.timestamp_seconds("id").alias("record_ts"),
        F.lit("k").alias("key"), F.lit("v").alias("value"))
    adaptive = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so few rows would share a task
    log_folder.write_log(log, str(tmp_path / "log"), offsets_per_file=50)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", adaptive)
    files = sorted((tmp_path / "log").rglob("*.parquet"))
    assert len(files) > 1
    read = [[row.offset for row in spark.read.parquet(str(file)).collect()] for file in files]
    assert all(offsets == sorted(offsets) for offsets in read)
    assert sorted(sum(read, [])) == list(range(1000))


class KafkaReader:
    """Takes options as a stream reader does; made up for the test, no broker is asked."""

    def __init__(self, rows):
        self.rows, self.options = rows, {}

    def format(self, name):
        assert name == "kafka"
        return self

    def option(self, name, value):
        self.options[name] = value
        return self

    def load(self):
        return self.rows


def test_kafka_options(spark):
    rows = spark.createDataFrame([], "key BINARY, value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP")
    reader = KafkaReader(rows)
    log_folder.kafka_records(reader, "broker:9092", "posts", max_offsets_per_trigger=500)
    assert reader.options == {
        "kafka.bootstrap.servers": "broker:9092", "subscribe": "posts", "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": 500,
    }


def test_command_line_reads_and_publishes_topics(spark, monkeypatch):
    from chirpflow import __main__ as command

    called = {}
    monkeypatch.setattr(command.log_folder, "kafka_records", lambda reader, *args, **options: ("records", *args, options))
    monkeypatch.setattr(command.log_folder, "kafka_publisher", lambda *args: ("publisher", *args))
    monkeypatch.setattr(command.jobs, "filter_job", lambda spark, source, sink, *rest, **options: called.update(source=source, sink=sink))
    assert command.main(["stream", "filter", "--kafka", "broker:9092", "--source", "posts", "--sink", "tagged",
                         "--checkpoint", "cp", "--max-offsets", "500"]) == 0
    assert called == {
        "source": ("records", "broker:9092", "posts", {"max_offsets_per_trigger": 500}),
        "sink": ("publisher", "broker:9092", "tagged"),
    }


def test_stream_location_of_a_single_file(spark, data_root):
    folder, glob = log_folder.stream_location(spark, f"{data_root}/sf0.001/tweet_log.parquet")
    assert folder == f"{data_root}/sf0.001" and glob == "tweet_log.parquet"


def test_count_values_pass_the_kafka_sink_mapping(spark):
    df = spark.createDataFrame([("u1", bytearray(8))], "key STRING, value BINARY")
    assert log_folder.kafka_sink_columns(df).schema.simpleString() == "struct<key:string,value:binary>"
    assert log_folder.kafka_sink_columns(df).select(F.octet_length("value")).first()[0] == 8


def test_command_line_runs_a_query(capsys, spark, data_root):
    from chirpflow.__main__ import main

    assert main(["run", "count_documents", f"{data_root}/sf0.001", "--show", "1"]) == 0
    assert "n_documents" in capsys.readouterr().out


def test_command_line_publishes_and_counts(spark, tmp_path, data_root):
    from chirpflow.__main__ import main
    from chirpflow.streaming import jobs

    log, state = str(tmp_path / "log"), str(tmp_path / "state")
    assert main(["publish", f"{data_root}/sf0.001/tweets.parquet", log, "--partitions", "3"]) == 0
    assert main(["stream", "count", "--source", log, "--feed", str(tmp_path / "feed"),
                 "--state", state, "--checkpoint", str(tmp_path / "cp")]) == 0
    published = log_folder.read_log_folder(spark, log).count()
    counted = jobs.read_window_updates(spark, state).agg(F.sum("tweet_count")).first()[0]
    assert counted == published


def test_command_line_table_jobs(spark, tmp_path, data_root, capsys):
    from chirpflow.__main__ import main

    tables_dir = f"{data_root}/sf0.001"
    commits = str(tmp_path / "commits")
    tables.read_commits(spark, tables_dir).write.parquet(commits)
    log = f"{tables_dir}/tweet_log.parquet"
    assert main(["table", "drain", "--log", log, "--commits", commits,
                 "--output", str(tmp_path / "d1")]) == 0
    assert main(["table", "drain", "--log", log, "--commits", commits,
                 "--output", str(tmp_path / "d2")]) == 0
    assert main(["table", "archive-dedupe", "--archive", f"{tables_dir}/tweet_archive.parquet",
                 "--output", str(tmp_path / "dedupe")]) == 0
    out = capsys.readouterr().out
    assert "drain: 0 rows" in out and "archive-dedupe:" in out
