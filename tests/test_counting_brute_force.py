"""Windowed counts on generated logs, checked against a plain Python loop.

The logs are made up for the test: several partitions, copies of positions,
re-sent records, null and malformed values, padded and prefixed user fields,
and record times that jump back and forth.
"""

import datetime as dt
import random
import re
from collections import Counter

import pytest

from chirpflow.operators import windows

EPOCH = dt.datetime(2026, 3, 2, 8, 0, tzinfo=dt.timezone.utc)
ENVELOPE = re.compile(r'"message":"([^"\n\r\x85  ]*)"')
USER = re.compile(r"user_id=([^;]+)")


def make_log(seed, partitions=3, per_partition=120):
    rng = random.Random(seed)
    rows = []
    for p in range(partitions):
        offset, clock = rng.randrange(0, 10_000), rng.randrange(0, 60_000)
        for _ in range(per_partition):
            offset += rng.choice([1, 1, 1, 2])
            clock += rng.randrange(0, 4_000)
            ms = clock - (rng.randrange(0, 90_000) if rng.random() < 0.15 else 0)
            user = rng.choice(["u1", "u2", "u42", "u42", " u7 "])
            body = rng.choice([
                f"user_id={user}; tweet_text=hi; hashtags=kafka",
                f"ref_user_id=r9; user_id={user}; tweet_text=x",
                "tweet_text=no user",
                f"user_id={user}; tweet_text=a\nb",
            ])
            value = rng.choice([f'{{"message":"{body}"}}'] * 6 + [None, "junk", '{"message": "x"}'])
            row = (p, offset, EPOCH + dt.timedelta(milliseconds=ms), user, value)
            rows.append(row)
            if rng.random() < 0.05:
                rows.append(row)
            if rng.random() < 0.03:
                offset += 1
                rows.append((p, offset, row[2], row[3], row[4]))
    rng.shuffle(rows)
    return rows


def counting_key(value):
    if value is None:
        return "UNKNOWN_USER"
    m = ENVELOPE.search(value)
    if not m:
        return "UNKNOWN_USER"
    u = USER.search(m.group(1))
    return u.group(1) if u else "UNKNOWN_USER"


def expected_counts(rows, grace_ms=0, lateness=True):
    records = {(p, o): (ts, counting_key(v)) for p, o, ts, _, v in rows}
    counts = Counter()
    for p in {p for p, _ in records}:
        clock = None
        for o in sorted(o for q, o in records if q == p):
            ts, user = records[(p, o)]
            us = (ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
            start = us - us % 30_000_000
            late = clock is not None and start + 30_000_000 + grace_ms * 1000 <= clock
            if not (lateness and late):
                counts[(user, start)] += 1
            clock = us if clock is None else max(clock, us)
    return counts


def spark_counts(df):
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return Counter({
        (r["user_id"], (r["window_start"].replace(tzinfo=dt.timezone.utc) - epoch)
         // dt.timedelta(microseconds=1)): r["tweet_count"]
        for r in df.collect()
    })


@pytest.fixture(scope="module", params=[11, 12])
def generated(spark, request):
    rows = make_log(request.param)
    df = spark.createDataFrame(
        rows, "partition INT, offset BIGINT, record_ts TIMESTAMP, key STRING, value STRING"
    )
    return rows, df


@pytest.mark.parametrize("block_size", [5, 1 << 20])
def test_counts_under_the_rule(generated, block_size):
    rows, df = generated
    got = spark_counts(windows.admitted_window_counts(df, block_size=block_size))
    assert got == expected_counts(rows)


def test_counts_with_grace(generated):
    rows, df = generated
    got = spark_counts(windows.admitted_window_counts(df, grace_seconds=60, block_size=7))
    assert got == expected_counts(rows, grace_ms=60_000)


def test_counts_without_a_rule(generated):
    rows, df = generated
    assert spark_counts(windows.window_counts(df)) == expected_counts(rows, lateness=False)
