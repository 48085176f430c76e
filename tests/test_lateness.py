"""The per-record lateness rule: a fixed example and brute-force checks."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from chirpflow.operators import lateness, windows

EPOCH = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

# Eight records of one partition around a 30-second boundary, made up for the test:
# (offset, user, milliseconds after 2024-01-01T00:00:00Z, admitted, running count)
BOUNDARY = [
    (0, "a", 1000, True, 1),
    (1, "a", 29999, True, 2),
    (2, "b", 10000, True, 1),
    (3, "b", 30000, True, 1),
    (4, "a", 5000, False, None),
    (5, "a", 6000, False, None),
    (6, "b", 59000, True, 2),
    (7, "b", 31000, True, 3),
]


def _log(spark, rows):
    records = [
        (p, o, EPOCH + dt.timedelta(milliseconds=ms), u, '{"message":"user_id=%s; tweet_text=x"}' % u)
        for p, o, ms, u in rows
    ]
    return spark.createDataFrame(
        records, "partition INT, offset BIGINT, record_ts TIMESTAMP, key STRING, value STRING"
    )


@pytest.fixture(scope="module")
def boundary_log(spark):
    return _log(spark, [(0, o, ms, u) for o, u, ms, _, _ in BOUNDARY])


@pytest.mark.parametrize("block_size", [1, 2, 3, 1 << 20])
def test_admitted_records(boundary_log, block_size):
    admitted = windows.admitted_records(boundary_log, block_size=block_size)
    assert {r["offset"] for r in admitted.collect()} == {o for o, _, _, ok, _ in BOUNDARY if ok}


def test_running_counts(boundary_log):
    got = {
        r["offset"]: r["running_count"]
        for r in windows.running_counts(windows.admitted_records(boundary_log)).collect()
    }
    assert got == {o: n for o, _, _, ok, n in BOUNDARY if ok}


def test_window_counts_under_the_rule(boundary_log):
    counts = {
        (r["user_id"], int((r["window_start"].replace(tzinfo=dt.timezone.utc) - EPOCH).total_seconds())):
        r["tweet_count"]
        for r in windows.admitted_window_counts(boundary_log).collect()
    }
    assert counts == {("a", 0): 2, ("b", 0): 1, ("b", 30): 3}


def test_grace_admits_recent_windows(boundary_log):
    counts = windows.admitted_window_counts(boundary_log, grace_seconds=60)
    assert counts.agg(F.sum("tweet_count")).first()[0] == len(BOUNDARY)


def _brute_force_stream_time(rows):
    """Greatest time at lower offsets of the same partition, by a plain loop."""
    result = {}
    for p, o, ms, _ in rows:
        earlier = [m for q, k, m, _ in rows if q == p and k < o]
        result[(p, o)] = max(earlier) if earlier else None
    return result


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("block_size", [1, 4, 16])
def test_two_level_stream_time_matches_brute_force(spark, seed, block_size):
    rng = random.Random(seed)
    rows = []
    for p in range(3):
        start = rng.randrange(0, 1000)
        offsets = sorted(rng.sample(range(start, start + 200), 60))
        for o in offsets:
            rows.append((p, o, rng.randrange(0, 600_000), "u%d" % rng.randrange(3)))
    timed = lateness.with_stream_time(
        _log(spark, rows).select("partition", "offset", "record_ts"), block_size
    )
    got = {
        (r["partition"], r["offset"]): None
        if r["stream_time"] is None
        else int((r["stream_time"].replace(tzinfo=dt.timezone.utc) - EPOCH) / dt.timedelta(milliseconds=1))
        for r in timed.collect()
    }
    assert got == _brute_force_stream_time(rows)


def test_initial_clock_carries_stream_time(spark):
    log = _log(spark, [(0, 10, 1000, "a"), (1, 5, 1000, "a")])
    clock = spark.createDataFrame(
        [(0, EPOCH + dt.timedelta(seconds=40))], "partition INT, clock TIMESTAMP"
    )
    timed = lateness.with_lateness(
        log.select("partition", "offset", "record_ts"), initial_clock=clock
    )
    late = {r["partition"]: r["late"] for r in timed.collect()}
    assert late == {0: True, 1: False}


def test_offset_resets_two_level_matches_brute_force(spark):
    from chirpflow.operators import commits as commit_ops

    rng = random.Random(7)
    rows, t = [], EPOCH
    for group in ("g1", "g2"):
        for partition in range(2):
            offset = 100
            for _ in range(80):
                t = t + dt.timedelta(seconds=rng.randrange(1, 50))
                offset = offset + rng.randrange(0, 5) if rng.random() > 0.1 else rng.randrange(0, 50)
                rows.append((group, partition, offset, t))
    rows += rows[:5]  # exact repeats change nothing
    df = spark.createDataFrame(
        rows, "group_id STRING, partition INT, committed_offset BIGINT, committed_at TIMESTAMP")
    want = set()
    for key in {(g, p) for g, p, _, _ in rows}:
        history = sorted({(at, o) for g, p, o, at in rows if (g, p) == key})
        for (at, o), (_, before) in zip(history[1:], history):
            if o < before:
                want.add((key[0], key[1], o, before))
    for bucket in (60, 600, 86_400):
        got = {(r["group_id"], r["partition"], r["committed_offset"], r["previous_offset"])
               for r in commit_ops.offset_resets(df, bucket_seconds=bucket).collect()}
        assert got == want


@pytest.mark.parametrize("block_size", [1, 2, 5])
def test_running_counts_in_small_pieces(boundary_log, block_size):
    admitted = windows.admitted_records(boundary_log)
    got = {r["offset"]: r["running_count"]
           for r in windows.running_counts(admitted, block_size=block_size).collect()}
    assert got == {o: n for o, _, _, ok, n in BOUNDARY if ok}


@pytest.mark.parametrize("block_size", [1, 3, 1 << 20])
def test_running_counts_match_brute_force(spark, block_size):
    rng = random.Random(5)
    rows = []
    for p in range(3):
        for o in sorted(rng.sample(range(0, 400), 80)):
            rows.append((p, o, rng.randrange(0, 90_000), rng.choice(["a", "b"])))
    log = _log(spark, rows)
    admitted = windows.admitted_records(log)
    got = {(r["partition"], r["offset"]): r["running_count"]
           for r in windows.running_counts(admitted, block_size=block_size).collect()}
    kept = sorted((r["user_id"], r["window_start"], r["partition"], r["offset"])
                  for r in admitted.collect())
    want, seen = {}, {}
    for user, start, p, o in kept:
        seen[(user, start)] = seen.get((user, start), 0) + 1
        want[(p, o)] = seen[(user, start)]
    assert got == want
