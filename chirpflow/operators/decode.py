"""Per-record decoding of the log: messages, keys, fields and documents.

Each operator takes raw log rows (copies included) and returns one result
per log position.  Parsing is row-local and happens before the dedupe
shuffle, so only the narrow result crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpflow.functions import message as msg
from chirpflow.functions import times
from chirpflow.operators.evaluate import derive
from chirpflow.operators.positions import one_per_position


def extract_messages(log: DataFrame) -> DataFrame:
    """``partition, offset, message`` for every record."""
    messages = log.select("partition", "offset", msg.message("value").alias("message"))
    return one_per_position(messages)


def key_by_user(log: DataFrame, default: str = msg.UNKNOWN_USER) -> DataFrame:
    """Re-key every record by the user its message names.

    The producer's key is ignored; records without an envelope or without
    a ``user_id`` get ``default`` and are still counted.
    """
    return one_per_position(
        log.select(
            "partition",
            "offset",
            "record_ts",
            msg.counting_key(msg.message("value"), default).alias("user_id"),
        )
    )


def malformed_records(log: DataFrame) -> DataFrame:
    """Raw records with no envelope (null values included): the reject table."""
    return one_per_position(
        log.where(msg.message("value").isNull()).select("partition", "offset", "value")
    )


def explode_fields(log: DataFrame) -> DataFrame:
    """Long table with one row per name-value pair, in message order.

    ``pos`` is the 0-based index among the record's kept pairs.  Repeated
    names stay separate rows; records without a message give no rows.
    Copies are merged once per record, on the message, and the pairs are
    exploded after that shuffle: the same bytes move in far fewer rows.
    """
    messages = derive(
        log,
        ["partition", "offset"],
        {"message": msg.message("value")},
        where=lambda r: r["message"].isNotNull(),
    )
    exploded = one_per_position(messages).select(
        "partition",
        "offset",
        F.posexplode(msg.pairs("message")).alias("pos", "pair"),
    )
    return exploded.select(
        "partition",
        "offset",
        F.col("pos").cast("int").alias("pos"),
        F.col("pair.name").alias("field"),
        F.col("pair.value").alias("field_value"),
    )


def _pairs_where(log: DataFrame, keep) -> DataFrame:
    """``partition, offset, kv`` (the message's pairs) for records passing ``keep``.

    The pairs come out of a zero-or-one-row ``explode`` so the optimizer
    cannot copy the whole parse into the filter.  Positions are deduped on
    the pairs array; maps are built after the shuffle.
    """
    kv = log.select(
        "partition",
        "offset",
        F.explode(
            F.filter(F.array(msg.pairs(msg.message("value"))), lambda p: p.isNotNull() & keep(p))
        ).alias("kv"),
    )
    return one_per_position(kv)


def to_documents(log: DataFrame) -> DataFrame:
    """``partition, offset, doc, valid`` for every record with a message.

    ``doc`` maps names to values with the last value of a repeated name;
    ``valid`` says whether it carries ``user_id`` and ``tweet_text``.
    """
    kv = _pairs_where(log, lambda p: F.lit(True))
    return kv.select(
        "partition",
        "offset",
        msg.document(F.col("kv")).alias("doc"),
        msg.pairs_have_fields(F.col("kv")).alias("valid"),
    )


def valid_documents(log: DataFrame) -> DataFrame:
    """``partition, offset, doc`` for records whose document is valid."""
    kv = _pairs_where(log, msg.pairs_have_fields)
    return kv.select("partition", "offset", msg.document(F.col("kv")).alias("doc"))


def filter_hashtag(log: DataFrame, tag: str = "kafka") -> DataFrame:
    """Records whose message carries ``hashtags=<tag>``, all columns unchanged."""
    kept = log.where(msg.carries_hashtag(msg.message("value"), tag))
    return one_per_position(kept.select("partition", "offset", "record_ts", "key", "value"))


def key_mismatch(log: DataFrame) -> DataFrame:
    """Records whose producer key is null or differs from their counting key."""
    keyed = derive(
        log,
        ["partition", "offset", "key"],
        {"user_id": msg.counting_key(msg.message("value"))},
    )
    return one_per_position(
        keyed.where(F.col("key").isNull() | (F.col("key") != F.col("user_id")))
    )


def parse_disagreements(log: DataFrame) -> DataFrame:
    """Records whose counting key differs from the ``user_id`` of their document.

    The count job reads the first ``user_id=`` substring untrimmed, the
    archive job the last ``user_id`` field trimmed; this lists where the two
    readings of the same bytes disagree.
    """
    with_message = derive(
        log,
        ["partition", "offset"],
        {"message": msg.message("value")},
        where=lambda r: r["message"].isNotNull(),
    )
    readings = derive(
        with_message,
        ["partition", "offset"],
        {
            "user_id": msg.counting_key("message"),
            "kv": msg.pairs("message"),
        },
    )
    compared = readings.select(
        "partition",
        "offset",
        "user_id",
        msg.last_value(F.col("kv"), "user_id").alias("doc_user_id"),
    )
    return one_per_position(
        compared.where(
            F.col("doc_user_id").isNotNull() & (F.col("user_id") != F.col("doc_user_id"))
        )
    )


def decoded_posts(log: DataFrame) -> DataFrame:
    """Valid records as a flat post table with a parsed creation time."""
    docs = valid_documents(log)
    return docs.select(
        "partition",
        "offset",
        F.col("doc")["user_id"].alias("user_id"),
        F.col("doc")["tweet_text"].alias("tweet_text"),
        F.col("doc")["hashtags"].alias("hashtags"),
        times.parse_post_time(F.col("doc")["timestamp"]).alias("posted_at"),
    )


def field_name_profile(log: DataFrame) -> DataFrame:
    """Per field name: pairs over all records and records with at least one.

    Copies are merged on each record's list of names (values never leave
    the scan), then one aggregation counts every name and, through the
    first occurrence of a name in its record, the records carrying it.
    """
    names = derive(
        log,
        ["partition", "offset"],
        {"names": msg.pairs(msg.message("value"))["name"]},
        where=lambda r: r["names"].isNotNull(),
    )
    unique = one_per_position(names)
    flagged = unique.select("names", F.posexplode("names").alias("pos", "field")).select(
        "field",
        (F.array_position("names", F.col("field")) == F.col("pos") + 1).alias("first"),
    )
    return flagged.groupBy("field").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.count_if(F.col("first")).alias("n_records"),
    )


# Characters that end a line, and so a message.
LINE_BREAK = "[\n\r\u0085\u2028\u2029]"

# An envelope with blanks around the colon.
LOOSE_MESSAGE = r'"message"[ \t]*:[ \t]*"([^"]*)"'


def repair_malformed(log: DataFrame) -> DataFrame:
    """Malformed records with their raw ``value`` and, if it can be saved, a ``repaired`` one.

    Line breaks become spaces.  The message is what stands in a loosely written
    envelope, or the whole value if there is no envelope and no quote.  It has
    to name a user and a text; the repaired value is a proper envelope of it.
    """
    rejected = one_per_position(
        log.where(msg.message("value").isNull()).select("partition", "offset", "record_ts", "key", "value")
    )
    line = F.regexp_replace("value", LINE_BREAK, " ")
    text = F.when(line.contains('"message"'), F.get(F.regexp_extract_all(line, F.lit(LOOSE_MESSAGE), 1), 0)).when(
        ~line.contains('"'), line
    )
    found = derive(rejected, rejected.columns, {"text": text})
    found = derive(found, [*rejected.columns, "text"], {"kv": msg.pairs("text")})
    repaired = F.when(msg.pairs_have_fields(F.col("kv")), msg.envelope(F.col("text")))
    return found.select(*rejected.columns, repaired.alias("repaired"))
