"""Time expressions: tumbling windows, ISO text for messages, and parsing.

All of them work on epoch microseconds, so results do not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# Default tumbling window of the count job, in seconds.
WINDOW_SECONDS = 30

# Creation time written by producers: seconds, an optional fraction of one
# to nine digits, and a literal Z.
ISO_UTC_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$"
ISO_UTC_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]X"

# Most epoch milliseconds that fit a timestamp, which counts microseconds.
MAX_EPOCH_MILLIS = (2**63 - 1) // 1000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def window_start(ts: Column | str, size_seconds: int = WINDOW_SECONDS) -> Column:
    """Start of the epoch-aligned ``[start, start + size)`` window holding ``ts``."""
    us = F.unix_micros(_col(ts))
    size = F.lit(size_seconds * MICROS_PER_SECOND)
    return F.timestamp_micros(us - F.pmod(us, size))


def shift(ts: Column | str, seconds: int) -> Column:
    """``ts`` moved by a whole number of seconds."""
    return F.timestamp_micros(F.unix_micros(_col(ts)) + F.lit(seconds * MICROS_PER_SECOND))


def hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return window_start(ts, 3600)


def iso_utc_text(ts: Column | str) -> Column:
    """UTC ISO-8601 text as a message timestamp.

    ``yyyy-MM-ddTHH:mm:ss``, then ``.`` and three digits when the
    microseconds make whole milliseconds, six digits otherwise, nothing for
    whole seconds, then ``Z``.  Built from integer arithmetic so that the
    session time zone plays no part.
    """
    us = F.unix_micros(_col(ts))
    of_day = F.pmod(us, F.lit(MICROS_PER_DAY))
    day = F.date_from_unix_date(((us - of_day) / F.lit(MICROS_PER_DAY)).cast("int"))
    hours = F.floor(of_day / F.lit(3600 * MICROS_PER_SECOND))
    minutes = F.pmod(F.floor(of_day / F.lit(60 * MICROS_PER_SECOND)), F.lit(60))
    seconds = F.pmod(F.floor(of_day / F.lit(MICROS_PER_SECOND)), F.lit(60))
    fraction = F.pmod(of_day, F.lit(MICROS_PER_SECOND))
    fraction_text = (
        F.when(fraction == 0, F.lit(""))
        .when(
            F.pmod(fraction, F.lit(1000)) == 0,
            F.format_string(".%03d", F.floor(fraction / 1000)),
        )
        .otherwise(F.format_string(".%06d", fraction))
    )
    return F.format_string(
        "%sT%02d:%02d:%02d%sZ",
        F.date_format(day, "yyyy-MM-dd"),
        hours,
        minutes,
        seconds,
        fraction_text,
    )


def parse_post_time(text: Column | str) -> Column:
    """Creation time from a message's ``timestamp`` field, or null.

    ISO UTC text with zero to nine fraction digits (cut to microseconds), or
    a string of digits read as epoch milliseconds.  Anything else is null.
    """
    t = _col(text)
    iso = F.try_to_timestamp(t, F.lit(ISO_UTC_FORMAT))
    millis = t.try_cast("bigint")
    in_range = millis <= F.lit(MAX_EPOCH_MILLIS)
    return (
        F.when(t.rlike(ISO_UTC_PATTERN), iso)
        .when(t.rlike(r"^[0-9]+$") & in_range, F.timestamp_millis(millis))
    )
