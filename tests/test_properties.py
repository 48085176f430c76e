"""Round trips and invariants over generated inputs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chirpflow.functions import codec, times
from chirpflow.operators import decode, publish

# Field text that the unescaped format carries intact: no quote, separator,
# line break or edge blanks (those are what the quarantine catches).
SAFE_TEXT = st.text(
    alphabet=st.characters(
        blacklist_characters='";\n\r\x85  =', blacklist_categories=("Cs",)
    ),
    min_size=1,
    max_size=30,
).map(lambda s: s.strip("".join(chr(i) for i in range(33)))).filter(bool)

TIMES = st.datetimes(
    min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2100, 1, 1)
).map(lambda t: t.replace(tzinfo=dt.timezone.utc))

FAST = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))


@FAST
@given(st.lists(st.tuples(SAFE_TEXT, SAFE_TEXT, SAFE_TEXT, TIMES), min_size=1, max_size=40))
def test_publish_then_decode_returns_the_fields(spark, posts):
    rows = [(i, u, t, x, h) for i, (u, x, h, t) in enumerate(posts)]
    tweets = spark.createDataFrame(
        rows, "tweet_id BIGINT, user_id STRING, created_at TIMESTAMP, tweet_text STRING, hashtags STRING"
    )
    encoded = publish.encode_tweets(tweets).select(
        F.lit(0).alias("partition"), F.col("tweet_id").alias("offset"),
        F.lit(None).cast("timestamp").alias("record_ts"), "key", "value")
    decoded = decode.decoded_posts(encoded).collect()
    got = {r["offset"]: (r["user_id"], r["tweet_text"], r["hashtags"], r["posted_at"]) for r in decoded}
    for i, u, t, x, h in rows:
        assert got[i][:3] == (u, x, h)
        assert got[i][3].replace(tzinfo=dt.timezone.utc) == t
    keys = {r["offset"]: r["user_id"] for r in decode.key_by_user(encoded).collect()}
    assert keys == {i: u for i, u, _, _, _ in rows}


@FAST
@given(st.lists(st.integers(min_value=-(2**63), max_value=2**63 - 1), min_size=1, max_size=50))
def test_count_codec_round_trip(spark, numbers):
    df = spark.createDataFrame([(n,) for n in numbers], "n BIGINT")
    back = df.select(codec.bytes_to_long(codec.long_to_bytes("n")).alias("m"),
                     codec.long_to_hex("n").alias("h")).collect()
    assert [r["m"] for r in back] == numbers
    assert [r["h"] for r in back] == [(n % 2**64).to_bytes(8, "big").hex().upper() for n in numbers]


@FAST
@given(st.lists(TIMES, min_size=1, max_size=50))
def test_iso_text_parses_back(spark, stamps):
    df = spark.createDataFrame([(t,) for t in stamps], "t TIMESTAMP")
    rows = df.select(times.iso_utc_text("t").alias("s"),
                     times.parse_post_time(times.iso_utc_text("t")).alias("p")).collect()
    for t, r in zip(stamps, rows):
        assert r["p"].replace(tzinfo=dt.timezone.utc) == t
        micros = t.microsecond
        frac = "" if micros == 0 else (f".{micros // 1000:03d}" if micros % 1000 == 0 else f".{micros:06d}")
        assert r["s"] == t.strftime("%Y-%m-%dT%H:%M:%S") + frac + "Z"


def test_records_split_into_messages_and_rejects(spark, data_root):
    log = spark.read.parquet(f"{data_root}/odd/tweet_log.parquet")
    positions = log.select("partition", "offset").distinct().count()
    messages = decode.extract_messages(log)
    with_message = messages.where(F.col("message").isNotNull()).count()
    assert with_message + decode.malformed_records(log).count() == positions


def test_counts_sum_to_the_records_they_count(spark, data_root):
    from chirpflow.operators import windows

    log = spark.read.parquet(f"{data_root}/odd/tweet_log.parquet")
    admitted = windows.admitted_records(log).count()
    counted = windows.admitted_window_counts(log).agg(F.sum("tweet_count")).first()[0]
    assert counted == admitted
    positions = log.select("partition", "offset").distinct().count()
    assert windows.window_counts(log).agg(F.sum("tweet_count")).first()[0] == positions
    assert admitted + windows.late_records(log).count() == positions
