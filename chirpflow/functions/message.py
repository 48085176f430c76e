"""Expressions that read the unescaped message envelope.

A log value looks like JSON but is read with regular expressions, exactly as
the producing and consuming programs do::

    {"message":"user_id=u1; timestamp=...; tweet_text=...; hashtags=kafka"}

Nothing in the envelope is escaped, so a ``"`` inside the text ends the
message, a ``;`` ends a field and a line break makes the record malformed.
The expressions here keep those rules on purpose: they define which records
the jobs count, filter and archive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Envelope pattern (Java regex): the shortest text between `"message":"` and the
# next `"`.  Java's `.` stops at LF, CR, U+0085, U+2028 and U+2029, so a line
# break inside the message means "no envelope here".
MESSAGE_PATTERN = r'"message":"(.*?)"'

# Counting-key pattern: the first `user_id=` anywhere in the message (so
# `ref_user_id=` also matches) and the run of non-`;` characters after it.
USER_ID_PATTERN = r"user_id=([^;]+)"

# Key given to records whose message names no user.
UNKNOWN_USER = "UNKNOWN_USER"

# Field separator: a `;` and any whitespace after it (Java `\s`).
FIELD_SEPARATOR_PATTERN = r";\s*"

# Characters removed from both ends of names and values: U+0000 to U+0020,
# the set Java's String.trim removes.
TRIM_CHARACTERS = "".join(chr(code) for code in range(0x21))

# Names a stored document must carry.
REQUIRED_FIELDS = ("user_id", "tweet_text")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def message(value: Column | str) -> Column:
    """Inner message of an envelope, or null when the value has none.

    The first match of the envelope pattern; an empty message stays ``''``.
    The regex appears once in the expression, so it runs once per row.
    """
    return F.get(F.regexp_extract_all(_col(value), F.lit(MESSAGE_PATTERN), 1), 0)


def counting_key(msg: Column | str, default: str = UNKNOWN_USER) -> Column:
    """User a record is counted under: first ``user_id=`` run, untrimmed.

    Records with no match, or no message, get ``default``.
    """
    found = F.get(F.regexp_extract_all(_col(msg), F.lit(USER_ID_PATTERN), 1), 0)
    return F.coalesce(found, F.lit(default))


def strip_edges(c: Column | str) -> Column:
    """Remove characters up to U+0020 from both ends (tabs included)."""
    return F.btrim(_col(c), F.lit(TRIM_CHARACTERS))


def pairs(msg: Column | str) -> Column:
    """Ordered ``array<struct<name, value>>`` of the message's fields.

    The message is split at each ``;`` plus following whitespace; pieces
    without ``=`` are dropped; the rest split at the first ``=`` and both
    sides are stripped.  Repeated names stay, in order.  Null for a null
    message, empty for an empty one.
    """
    pieces = F.split(_col(msg), FIELD_SEPARATOR_PATTERN)
    with_eq = F.filter(pieces, lambda p: F.instr(p, "=") > 0)
    return F.transform(
        with_eq,
        lambda p: F.struct(
            strip_edges(F.substring_index(p, "=", 1)).alias("name"),
            strip_edges(F.substring(p, F.instr(p, "=") + 1, F.length(p))).alias("value"),
        ),
    )


def _last_index(names: Column, name: Column) -> Column:
    """1-based index of the last ``name`` in ``names``; 0 when absent."""
    from_end = F.array_position(F.reverse(names), name)
    return F.when(from_end > 0, (F.size(names) - from_end + 1).cast("int")).otherwise(F.lit(0))


def last_value(pair_array: Column, name: str) -> Column:
    """Value of the last pair called ``name``, or null if there is none."""
    index = _last_index(pair_array["name"], F.lit(name))
    return F.when(index > 0, F.element_at(pair_array["value"], index))


def last_field(msg: Column | str, name: str) -> Column:
    """Value of the message's last field called ``name``, or null; no full parse.

    A field starts the message or follows a ``;``; its name is what comes
    before its first ``=``, stripped of characters up to U+0020, and its
    value runs to the next ``;``.  One native regex finds every field named
    ``name``; the last one's value is stripped like ``pairs`` strips it.
    """
    edge = r"[\x00-\x20]*"
    pattern = rf"(?:\A|;){edge}\Q{name}\E{edge}=([^;]*)"
    values = F.regexp_extract_all(_col(msg), F.lit(pattern), 1)
    return strip_edges(F.try_element_at(values, F.lit(-1)))


def document(pair_array: Column) -> Column:
    """``map<string,string>`` of the pairs; the last value of a name wins.

    Like an insertion-ordered map that is appended to: a name keeps the
    position of its first occurrence and takes the value of its last.
    Messages without repeated names, nearly all of them, zip names and
    values directly; the others look up each name's last value.  The map
    never relies on ``spark.sql.mapKeyDedupPolicy``.
    """
    names = pair_array["name"]
    values = pair_array["value"]
    distinct = F.array_distinct(names)
    last_values = F.transform(distinct, lambda n: F.element_at(values, _last_index(names, n)))
    return (
        F.when(F.size(distinct) == F.size(names), F.map_from_arrays(names, values))
        .otherwise(F.map_from_arrays(distinct, last_values))
    )


def pairs_have_fields(pair_array: Column, names=REQUIRED_FIELDS) -> Column:
    """True when the pairs name every field in ``names``."""
    test = F.lit(True)
    for name in names:
        test = test & F.array_contains(pair_array["name"], F.lit(name))
    return test


def carries_hashtag(msg: Column | str, tag: str = "kafka") -> Column:
    """Case-sensitive substring test for ``hashtags=<tag>``; false for null.

    ``hashtags=kafkaesque`` and a text that mentions ``hashtags=kafka``
    pass, ``hashtags=java,kafka`` does not: the test is on the raw message
    text, not on parsed fields.
    """
    return F.coalesce(_col(msg).contains(F.lit("hashtags=" + tag)), F.lit(False))


def envelope(body: Column) -> Column:
    """Wrap a message body as ``{"message":"<body>"}`` without escaping."""
    return F.concat(F.lit('{"message":"'), body, F.lit('"}'))


def message_body(user_id: Column, timestamp_text: Column, text: Column, hashtags: Column) -> Column:
    """The four producer fields in fixed order; nulls print as ``null``."""
    return F.format_string(
        "user_id=%s; timestamp=%s; tweet_text=%s; hashtags=%s",
        user_id,
        timestamp_text,
        text,
        hashtags,
    )


def tags(hashtags: Column) -> Column:
    """Distinct tags of a ``hashtags`` value that may list several: ``#`` and blanks removed, A-Z in lower case."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    clean = lambda tag: F.translate(F.rtrim(F.ltrim(tag, F.lit(TRIM_CHARACTERS + "#")), F.lit(TRIM_CHARACTERS)), upper, upper.lower())
    return F.array_distinct(F.filter(F.transform(F.split(hashtags, ","), clean), lambda tag: tag != ""))
