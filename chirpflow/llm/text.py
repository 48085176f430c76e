"""Words of a text: runs of characters other than ASCII white space.

The column functions here run inside Spark; ``find_words`` and
``single_spaced`` do the same on Arrow string arrays inside a task, for all
rows of a block at once.  White space is ASCII, so bytes can be compared
without decoding UTF-8.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[ord(c) for c in SPACES]] = True
#: Byte to byte, A-Z to a-z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def unused_names(df: DataFrame, *names: str) -> list[str]:
    """``names``, each lengthened until no column of ``df`` is called that."""
    taken, found = {name.lower() for name in df.columns}, []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        found.append(name)
    return found


@dataclass
class Words:
    """The words of a block of rows.

    Word i is ``data[start[i]:end[i]]``; row r has the words from
    ``first[r]`` up to ``first[r + 1]``.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def per_row(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def row(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.per_row)


def text_blocks(
    texts: pa.Array, max_bytes: int = 1 << 22
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, offsets)`` of consecutive rows of up to ``max_bytes``.

    A longer text is a block of its own.  Null is an empty text.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1
        stop = min(max(stop, row + 1), len(texts))
        yield row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    inside = ~IS_SPACE[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    border = offsets[(offsets > 0) & (offsets < len(data))]
    begins[border] = inside[border]
    ends[border - 1] = inside[border - 1]
    start = np.flatnonzero(begins)
    return Words(data, start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets))


def single_spaced(words: Words) -> Words:
    """The same words with one space between neighbours and nothing else."""
    length = words.end - words.start
    gap = np.ones(len(length), dtype=np.int64)
    has_words = words.per_row > 0
    gap[words.first[:-1][has_words]] = 0
    end = np.cumsum(length + gap)
    start = end - length
    data = np.full(int(end[-1]) if len(end) else 0, ord(" "), dtype=np.uint8)
    # The bytes of all words, in order, on both sides.
    data[_spread(start, end, len(data))] = words.data[_spread(words.start, words.end, len(words.data))]
    return Words(data, start, end, words.first)


def _spread(start: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """True from each start up to its end; the ranges don't overlap."""
    step = np.zeros(size + 1, dtype=np.int8)
    step[start] += 1  # starts are distinct, and so are ends
    step[end] -= 1
    return np.cumsum(step[:-1], dtype=np.int8).astype(bool)


#: A random number for each byte value, and an odd one whose powers mark places.
BYTE_CODES = np.random.default_rng(7).integers(0, 2**64, 256, dtype=np.uint64)
PLACE = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over the others; one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word."""
    length = words.end - words.start
    if not len(length):
        return np.zeros(0, np.uint64)
    first = np.cumsum(length) - length
    place = np.arange(int(length.sum())) - np.repeat(first, length)
    powers = np.cumprod(np.full(int(length.max()), PLACE))
    codes = BYTE_CODES[words.data[_spread(words.start, words.end, len(words.data))]] * powers[place]
    return mixed(np.add.reduceat(codes, first))
