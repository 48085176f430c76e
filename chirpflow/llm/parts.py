"""Counting keys over blocks of texts that many tasks hold.

A block names each different key it has once, with how often it has it.  Keys
are dealt to numbered parts by their size; each part adds up its keys, and
answers every block in the order in which the block asked.  Numbers are packed
by place of their bytes, since the higher ones are mostly alike.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

ASKED = "part int, block long, keys binary, own binary"


def packed(numbers: np.ndarray) -> bytes:
    return zstandard.compress(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes())


def unpacked(data: bytes, kind: type) -> np.ndarray:
    places = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(places.T).view(kind).ravel()


def deal(keys: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each part that some of the 64-bit ``keys`` belong to, and their places, by key."""
    order = np.argsort(keys, kind="stable")
    part = ((keys[order] >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    numbers, first = np.unique(part, return_index=True)
    return zip(numbers.tolist(), np.split(order, first[1:]))


def question(block: int, asked: Iterable[tuple[int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """Rows of ``ASKED`` for ``(part, keys, own counts)``."""
    asked = list(asked)
    return pa.RecordBatch.from_pydict({
        "part": pa.array([part for part, _, _ in asked], pa.int32()),
        "block": pa.array([block] * len(asked), pa.int64()),
        "keys": pa.array([packed(np.diff(keys, prepend=np.uint64(0))) for _, keys, _ in asked], pa.binary()),
        "own": pa.array([packed(own.astype(np.uint32)) for _, _, own in asked], pa.binary()),
    })


def add_up(asked: DataFrame) -> DataFrame:
    """``(block, part, counts, seen)``: totals for the keys of each question.

    ``seen`` adds up to the number of different keys with a count above 0.
    """

    def answer(table: pa.Table) -> pa.Table:
        keys = [np.cumsum(unpacked(steps, np.uint64)) for steps in table["keys"].to_pylist()]
        own = np.concatenate([unpacked(own, np.uint32) for own in table["own"].to_pylist()])
        ends = np.cumsum([*map(len, keys)])
        different, at = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(at, own, len(different)).astype(np.int64)
        return pa.table({
            "block": table["block"],
            "part": table["part"],
            "counts": pa.array([packed(c) for c in np.split(total[at], ends[:-1])], pa.binary()),
            "seen": pa.array([int((total > 0).sum())] + [0] * (len(ends) - 1), pa.int64()),
        })

    return asked.groupBy("part").applyInArrow(answer, "block long, part int, counts binary, seen long")
