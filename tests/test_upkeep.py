"""Gaps, repairs, erasure, audits, tag trends and deliveries on small rows made up for the test."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from chirpflow import schemas
from chirpflow.operators import count_feed, decode, erase, positions, windows
from chirpflow.plans import erasure, table_jobs
from chirpflow.sources import document_store, tables
from chirpflow.streaming import jobs
from tests.compare import spark_rows

START = dt.datetime(2026, 3, 2, 8, tzinfo=dt.timezone.utc)


def log_of(spark, rows):
    """Log records from ``(partition, offset, seconds, value)``."""
    rows = [(p, o, START + dt.timedelta(seconds=s), "k", value) for p, o, s, value in rows]
    return spark.createDataFrame(rows, schemas.RECORDS)


def post(user, text="hi", tag="kafka"):
    return f'{{"message":"user_id={user}; tweet_text={text}; hashtags={tag}"}}'


@pytest.mark.parametrize("block_size", [1, 4, 1 << 20])
def test_missing_offsets_cross_blocks(spark, block_size):
    landed = [3, 3, 4, 9, 10, 12, 30]
    log = log_of(spark, [(0, o, 0, None) for o in landed[::-1]] + [(1, 5, 0, None)])
    found = sorted(tuple(r) for r in positions.missing_offsets(log, block_size).collect())
    assert found == [(0, 5, 8, 4), (0, 11, 11, 1), (0, 13, 29, 17)]


def test_tags_rise_against_the_hour_before(spark):
    hours = {0: ["Kafka", "kafka, #spark", "#SPARK ,spark,,"], 1: ["kafka"] * 3 + ["flink"], 3: ["kafka", "kafka"]}
    rows = [(0, h * 10 + i, h * 3600, post("u", tag=tag)) for h, tags in hours.items() for i, tag in enumerate(tags)]
    found = windows.trending_tags(log_of(spark, rows), n=2)
    got = sorted(((r.hour_start - found.agg(F.min("hour_start")).first()[0]).seconds // 3600, *r[1:]) for r in found.collect())
    assert got == [(0, 1, "kafka", 2, 2), (0, 2, "spark", 2, 2), (1, 1, "flink", 1, 1), (1, 2, "kafka", 3, 1), (3, 1, "kafka", 2, 2)]


@pytest.mark.parametrize("span, block_size", [(1 << 40, 1 << 20), (7, 2)])
def test_two_clocks_match_a_replay(spark, span, block_size):
    pick = random.Random(4)
    rows = [(o % 3, o, o * 7 + pick.choice([0, 0, 0, -90, 200, -400]), post(f"u{o % 2}")) for o in range(120)]
    landings = [(seq * 5, *rows[i][:2], START) for seq, i in enumerate(pick.sample(range(120), 115) + [3, 4, 5])]
    want, clock, landed, late = {}, None, set(), {}
    for p in range(3):
        own = None
        for row in (r for r in rows if r[0] == p):
            end = row[2] // 30 * 30 + 30
            late[row[:2]] = own is not None and end <= own
            own = row[2] if own is None else max(own, row[2])
    by_place = {row[:2]: row for row in rows}
    order = [by_place[place[1:3]] for place in landings] + rows  # what never landed comes last
    for i, row in enumerate(order):
        if row[:2] in landed:
            continue
        landed.add(row[:2])
        start = row[2] // 30 * 30
        behind = i < len(landings) and clock is not None and start + 90 <= clock
        counts = want.setdefault((f"u{row[1] % 2}", start), [0, 0])
        counts[0] += not late[row[:2]]
        counts[1] += not behind
        if i < len(landings):
            clock = row[2] if clock is None else max(clock, row[2])
    found = windows.exact_and_watermark_counts(
        log_of(spark, rows), spark.createDataFrame(landings, schemas.LANDINGS), 60, span=span, block_size=block_size
    ).withColumn("start", F.unix_seconds("window_start") - int(START.timestamp()))
    assert {(r.user_id, r.start): [r.exact_count, r.watermark_count] for r in found.collect()} == want


def test_audit_finds_lost_repeated_and_untrue_counts(spark):
    sizes = spark.createDataFrame([("a", 3), ("a", 3), ("a", 1), ("b", 2)], "user_id string, tweet_count long")
    published = [("a", 3), ("a", 2), ("a", 2), ("a", 2), ("a", 1), ("b", 2), ("b", 5), ("b", -1), (None, 4)]
    topic = spark.createDataFrame(
        [(0, i, START, key, n.to_bytes(8, "big", signed=True)) for i, (key, n) in enumerate(published * 2)], schemas.COUNT_RECORDS
    ).where("offset < 9")
    found = sorted(tuple(r) for r in count_feed.audit_counts(sizes, topic.union(topic)).collect())
    assert found == [("a", 2, 0, 2, 3), ("a", 3, 2, 2, 1), ("b", 5, 0, 0, 1)]


BROKEN = {
    '{"message":"user_id=u1; tweet_text=two\nlines"}': "user_id=u1; tweet_text=two lines",
    '{"message" : "user_id=u1; tweet_text=blank"}': "user_id=u1; tweet_text=blank",
    "tweet_text=bare; user_id =u1": "tweet_text=bare; user_id =u1",
    '{"message":"user_id=u1; tweet_text=cut off': None,
    '{"message" : "user_id=u1"}': None,
    'user_id=u1; tweet_text=a "quote"': None,
    "junk": None,
}


def test_repairs_are_readable_and_the_rest_is_kept(spark, tmp_path):
    values = [*BROKEN, None, post("u9")]
    log = log_of(spark, [(0, i, 0, value) for i, value in enumerate(values)] * 2)
    repaired = table_jobs.write_repairs(log, str(tmp_path / "log"), str(tmp_path / "lost"))
    want = {i: f'{{"message":"{text}"}}' for i, text in enumerate(BROKEN.values()) if text}
    assert {r.offset: r.value for r in repaired.collect()} == want
    assert decode.malformed_records(repaired).count() == 0
    lost = {r.offset: r.value for r in spark.read.parquet(str(tmp_path / "lost")).collect()}
    assert lost == {i: value for i, value in enumerate(values[:-1]) if i not in want}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_an_erased_user_is_gone_and_others_stay(spark, tmp_path, data_root, dataset):
    source, target = f"{data_root}/{dataset}", str(tmp_path / "tables")
    erasure.write_without_user(spark, source, target)
    assert erasure.erase_user(spark, source).count() > 0
    assert erasure.erase_user(spark, target).count() == 0
    for name, keys in erase.RECORD_KEYS.items():
        before, after = tables.read_table(spark, source, name), tables.read_table(spark, target, name)
        gone = before.where(erase.belongs_to(name, "u42")).select(*keys).distinct()
        assert spark_rows(after) == spark_rows(before.join(gone, keys, "left_anti").select(*before.columns))


def test_only_the_user_is_erased_not_who_mentions_them(spark):
    values = [post("u42"), "xuser_id=u42", "user_id = u42;", "user_id=u421", post("u1", "dear u42"), "user_id=U42", "user_id\t=u42"]
    log = log_of(spark, [(0, i, 0, value) for i, value in enumerate(values)])
    assert sorted(r.record_id for r in erase.records_of({"tweet_log": log}, "u42").collect()) == ["0:0", "0:2", "0:6"]


def test_a_batch_delivered_again_is_stored_once(spark, tmp_path):
    source, store_path = str(tmp_path / "log"), str(tmp_path / "store")
    plain, failed = document_store.folder_store(store_path), []

    def failing(docs, batch_id):
        plain(docs, batch_id)
        if not failed:
            failed.append(batch_id)
            raise OSError("made up for the test: the store went away after writing")

    log_of(spark, [(0, i, 0, post(f"u{i}", f"a; extra={i}; extra=last")) for i in range(5)]).write.parquet(source)
    run = lambda: jobs.archive_job(spark, source, failing, str(tmp_path / "checkpoint"))
    with pytest.raises(Exception, match="the store went away"):
        run()
    run()
    log_of(spark, [(0, i, 0, post(f"u{i}", "b")) for i in range(5, 7)]).write.mode("append").parquet(source)
    run()
    stored = {r.offset: [tuple(x) for x in r.doc] for r in document_store.read_stored(spark, store_path).collect()}
    assert sorted(stored) == list(range(7)) and document_store.read_stored(spark, store_path).count() == 7
    assert stored[2] == [("user_id", "u2"), ("tweet_text", "a"), ("extra", "last"), ("hashtags", "kafka")]


def test_state_that_cannot_be_read_stops_the_job(spark, tmp_path):
    assert jobs._read_batches(spark, str(tmp_path / "missing")) is None
    (tmp_path / "state").mkdir()
    (tmp_path / "state" / "part-0.parquet").write_text("made up for the test: not a Parquet file")
    with pytest.raises(Exception):
        jobs._read_batches(spark, str(tmp_path / "state"))
