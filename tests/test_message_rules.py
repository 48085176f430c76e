"""Reading rules on hostile payloads: envelope, counting key, fields, documents.

All payloads are made up for the test; several are deliberately malformed.
"""

import pytest

from chirpflow.functions import message as msg
from chirpflow.operators import decode

# (case, value, has message, pairs, passes kafka filter, counting key, document or None)
CASES = [
    ("plain", '{"message":"user_id=u1; timestamp=2024-01-01T00:00:01Z; tweet_text=hi; hashtags=kafka"}',
     True, 4, True, "u1", {"user_id": "u1", "timestamp": "2024-01-01T00:00:01Z", "tweet_text": "hi", "hashtags": "kafka"}),
    ("tag_only_in_text", '{"message":"user_id=u2; tweet_text=hi #kafka; hashtags=java"}',
     True, 3, False, "u2", {"user_id": "u2", "tweet_text": "hi #kafka", "hashtags": "java"}),
    ("tag_prefix", '{"message":"user_id=u1; hashtags=kafkaesque"}', True, 2, True, "u1", None),
    ("tag_second_in_list", '{"message":"user_id=u1; hashtags=java,kafka"}', True, 2, False, "u1", None),
    ("tag_case", '{"message":"user_id=u1; hashtags=Kafka"}', True, 2, False, "u1", None),
    ("needle_in_text", '{"message":"user_id=u1; tweet_text=see hashtags=kafka; hashtags=java"}',
     True, 3, True, "u1", {"user_id": "u1", "tweet_text": "see hashtags=kafka", "hashtags": "java"}),
    ("space_after_colon", '{"message": "user_id=u1; tweet_text=x; hashtags=kafka"}',
     False, 0, False, "UNKNOWN_USER", None),
    ("not_json", 'xx "message":"user_id=u1; tweet_text=x" yy', True, 2, False, "u1",
     {"user_id": "u1", "tweet_text": "x"}),
    ("two_envelopes", '{"message":"user_id=u1"}{"message":"user_id=u2; hashtags=kafka"}',
     True, 1, False, "u1", None),
    ("empty_message", '{"message":""}', True, 0, False, "UNKNOWN_USER", None),
    ("escaped_quote", '{"message":"user_id=u1; tweet_text=say \\"hi\\"; hashtags=kafka"}',
     True, 2, False, "u1", {"user_id": "u1", "tweet_text": "say \\"}),
    ("semicolon_in_text", '{"message":"user_id=u1; tweet_text=a; b; hashtags=kafka"}',
     True, 3, True, "u1", {"user_id": "u1", "tweet_text": "a", "hashtags": "kafka"}),
    ("duplicate_key", '{"message":"user_id=u1; user_id=u2; tweet_text=x"}', True, 3, False, "u1",
     {"user_id": "u2", "tweet_text": "x"}),
    ("padded_value", '{"message":"user_id= u1 ; tweet_text=x"}', True, 2, False, " u1 ",
     {"user_id": "u1", "tweet_text": "x"}),
    ("padded_key", '{"message":"user_id =u1; tweet_text=x"}', True, 2, False, "UNKNOWN_USER",
     {"user_id": "u1", "tweet_text": "x"}),
    ("empty_values", '{"message":"user_id=; tweet_text="}', True, 2, False, "UNKNOWN_USER",
     {"user_id": "", "tweet_text": ""}),
    ("key_suffix", '{"message":"ref_user_id=u9; user_id=u1; tweet_text=x"}', True, 3, False, "u9",
     {"ref_user_id": "u9", "user_id": "u1", "tweet_text": "x"}),
    ("no_user", '{"message":"tweet_text=x; hashtags=kafka"}', True, 2, True, "UNKNOWN_USER", None),
    ("tabs_extra_and_empty_key", '{"message":"user_id=u1;tweet_text=\tx\t;lang=fr;=z;"}',
     True, 4, False, "u1", {"user_id": "u1", "tweet_text": "x", "lang": "fr", "": "z"}),
    ("line_feed", '{"message":"user_id=u1; tweet_text=a\nb"}', False, 0, False, "UNKNOWN_USER", None),
    ("carriage_return", '{"message":"user_id=u1; tweet_text=a\rb"}', False, 0, False, "UNKNOWN_USER", None),
    ("unicode_line_separator", '{"message":"user_id=u1; tweet_text=a b"}',
     False, 0, False, "UNKNOWN_USER", None),
    ("null_value", None, False, 0, False, "UNKNOWN_USER", None),
]


@pytest.fixture(scope="module")
def log(spark):
    rows = [(0, i, None, "k", case[1]) for i, case in enumerate(CASES)]
    return spark.createDataFrame(
        rows, "partition INT, offset BIGINT, record_ts TIMESTAMP, key STRING, value STRING"
    )


def _by_offset(df, column):
    return {r["offset"]: r[column] for r in df.collect()}


def test_envelope_found(log):
    messages = _by_offset(decode.extract_messages(log), "message")
    for i, case in enumerate(CASES):
        assert (messages[i] is not None) == case[2], case[0]


def test_empty_message_is_not_null(log):
    messages = _by_offset(decode.extract_messages(log), "message")
    assert messages[[c[0] for c in CASES].index("empty_message")] == ""


def test_pair_counts(log):
    counts = decode.explode_fields(log).groupBy("offset").count()
    got = _by_offset(counts, "count")
    for i, case in enumerate(CASES):
        assert got.get(i, 0) == case[3], case[0]


def test_hashtag_filter(log):
    kept = {r["offset"] for r in decode.filter_hashtag(log, "kafka").collect()}
    assert kept == {i for i, case in enumerate(CASES) if case[4]}


def test_counting_key(log):
    keys = _by_offset(decode.key_by_user(log), "user_id")
    for i, case in enumerate(CASES):
        assert keys[i] == case[5], case[0]


def test_valid_documents(log):
    docs = _by_offset(decode.valid_documents(log), "doc")
    for i, case in enumerate(CASES):
        assert docs.get(i) == case[6], case[0]


def test_malformed_records_are_the_rest(log):
    rejects = {r["offset"] for r in decode.malformed_records(log).collect()}
    assert rejects == {i for i, case in enumerate(CASES) if not case[2]}


def test_pairs_keep_order_and_repeats(spark):
    df = spark.createDataFrame([("a=1; b=2;  a=3;x;=4",)], "m STRING")
    got = df.select(msg.pairs("m").alias("p")).first()["p"]
    assert [(p["name"], p["value"]) for p in got] == [("a", "1"), ("b", "2"), ("a", "3"), ("", "4")]


def test_document_keeps_first_position_and_last_value(spark):
    df = spark.createDataFrame([("a=1; b=2; a=3",)], "m STRING")
    doc = df.select(msg.document(msg.pairs("m")).alias("d")).first()["d"]
    assert list(doc.items()) == [("a", "3"), ("b", "2")]


def test_hashtag_filter_on_null_is_false(spark):
    df = spark.createDataFrame([(None,)], "m STRING")
    assert df.select(msg.carries_hashtag("m").alias("k")).first()["k"] is False


def test_strip_edges_removes_control_characters(spark):
    df = spark.createDataFrame([("\t\x01 a b \x0b\x00",)], "s STRING")
    assert df.select(msg.strip_edges("s").alias("t")).first()["t"] == "a b"


def test_no_python_udf_in_decoding_plans(log):
    for df in (decode.valid_documents(log), decode.explode_fields(log), decode.key_by_user(log)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_valid_documents_parse_the_envelope_once(log):
    plan = decode.valid_documents(log)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract") == 1


def test_post_time_parsing(spark):
    import datetime as dt

    from chirpflow.functions import times

    utc = dt.timezone.utc
    cases = [
        ("2026-03-02T08:00:07Z", dt.datetime(2026, 3, 2, 8, 0, 7, tzinfo=utc)),
        ("2026-03-02T08:00:07.5Z", dt.datetime(2026, 3, 2, 8, 0, 7, 500000, tzinfo=utc)),
        ("2026-03-02T08:00:07.179Z", dt.datetime(2026, 3, 2, 8, 0, 7, 179000, tzinfo=utc)),
        ("2026-03-02T08:00:07.179575Z", dt.datetime(2026, 3, 2, 8, 0, 7, 179575, tzinfo=utc)),
        ("2026-03-02T08:00:07.123456789Z", dt.datetime(2026, 3, 2, 8, 0, 7, 123456, tzinfo=utc)),
        ("1772438407179", dt.datetime(2026, 3, 2, 8, 0, 7, 179000, tzinfo=utc)),
        ("2026-03-02 08:00:07Z", None),
        ("2026-03-02T08:00:07", None),
        ("2026-13-02T08:00:07Z", None),
        ("2026-03-02T08:00:07.1234567890Z", None),
        ("-1772438407179", None),
        ("99999999999999999999999", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "t STRING")
    got = [r["p"] for r in df.select(times.parse_post_time("t").alias("p")).collect()]
    for (text, want), value in zip(cases, got):
        value = None if value is None else value.replace(tzinfo=utc)
        assert value == want, text


def test_last_field_agrees_with_the_full_parse(spark):
    # Messages made up for the test, with names padded, prefixed, repeated or embedded.
    messages = [
        "hashtags=a; hashtags = b ;x=1", "tweet_text=hashtags=x", " hashtags\t=\tk\t",
        "hashtagsX=1", "xhashtags=1", "hashtags=", ";hashtags=z", "a;  hashtags=q",
        "hashtags=a=b", "user_id=u1;hashtags=kafka;", "hashtags", "", None,
        "tweet_text=hi; hashtags=java; note hashtags=kafka",
    ]
    df = spark.createDataFrame([(m,) for m in messages], "m STRING")
    rows = df.select(
        msg.last_field("m", "hashtags").alias("fast"),
        msg.last_value(msg.pairs("m"), "hashtags").alias("full"),
    ).collect()
    for m, r in zip(messages, rows):
        assert r["fast"] == r["full"], m
