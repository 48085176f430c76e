"""Codecs for the count topic: 64-bit counts as 8 big-endian bytes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COUNT_BYTES = 8


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def long_to_bytes(n: Column | str) -> Column:
    """Two's-complement big-endian 8-byte encoding of a ``bigint``."""
    return F.unhex(F.lpad(F.hex(_col(n).cast("bigint")), 2 * COUNT_BYTES, "0"))


def long_to_hex(n: Column | str) -> Column:
    """The 8-byte encoding as 16 upper-case hexadecimal digits."""
    return F.lpad(F.hex(_col(n).cast("bigint")), 2 * COUNT_BYTES, "0")


def bytes_to_long(b: Column | str) -> Column:
    """Signed big-endian reading of exactly 8 bytes; null for other sizes."""
    value = _col(b)
    signed = F.conv(F.hex(value), 16, -10).cast("bigint")
    return F.when(F.octet_length(value) == COUNT_BYTES, signed)


def bytes_to_hex(b: Column | str) -> Column:
    """Upper-case hexadecimal of a binary value; null stays null."""
    return F.hex(_col(b))
