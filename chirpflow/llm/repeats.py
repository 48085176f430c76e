"""Removing passages of words that occur more than once in a corpus.

A passage counts from ``WINDOW`` words on.  Every word goes that lies in a window
of so many words whose sequence also starts somewhere else.

Windows are compared without pairing texts up.  Each window has an anchor: its
run of ``ANCHOR`` words with the smallest hash.  Equal windows have equal anchors,
so a window whose anchor is unique is unique.  Neighbouring windows that share
an anchor form one short passage.  Passages with the same anchor meet in one
shard, where a suffix automaton is built of them.  Each passage then streams
through the automaton, which knows for every place how often the last
``WINDOW`` words occur in the shard.

An anchor with very many occurrences (a licence text, say) would bring as many
different passages together.  Its windows are counted one by one instead, by
128 bits of hash.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from chirpflow.llm.parts import ASKED, add_up, deal, question, unpacked
from chirpflow.llm.text import PLACE, Words, find_words, mixed, single_spaced, text_blocks, word_hashes
from chirpflow.session import scratch_path

WINDOW, ANCHOR = 35, 16
BLOCK_BYTES = 1 << 21
#: Bytes of text for each shard of passages, about.
SHARD_BYTES = 1 << 23
#: Occurrences of an anchor from which its windows are counted one by one.
COMMON = 1000


class SuffixAutomaton:
    """All runs of symbols in the sequences added, and how often each occurs."""

    def __init__(self):
        self.next, self.link, self.length, self.count = [{}], [-1], [0], [0]

    def add(self, symbols: list, times: int) -> None:
        state = 0
        for symbol in symbols:
            state = self._extend(state, symbol)
            self.count[state] += times

    def _extend(self, last: int, symbol) -> int:
        if symbol in self.next[last]:
            return self._exact(last, symbol)
        state = self._state({}, self.length[last] + 1, 0)
        while last >= 0 and symbol not in self.next[last]:
            self.next[last][symbol] = state
            last = self.link[last]
        self.link[state] = self._exact(last, symbol) if last >= 0 else 0
        return state

    def _exact(self, last: int, symbol) -> int:
        """The state after ``symbol`` that stands for no longer runs, split off if need be."""
        old = self.next[last][symbol]
        if self.length[old] == self.length[last] + 1:
            return old
        new = self._state(dict(self.next[old]), self.length[last] + 1, self.link[old])
        self.link[old] = new
        while last >= 0 and self.next[last].get(symbol) == old:
            self.next[last][symbol] = new
            last = self.link[last]
        return new

    def _state(self, following: dict, length: int, link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        self.count.append(0)
        return len(self.next) - 1

    def finish(self) -> None:
        """Adds the occurrences of longer runs to those of their ends."""
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            self.count[self.link[state]] += self.count[state]

    def occurrences(self, symbols: list, size: int) -> list[int]:
        """How often each run of ``size`` of the added ``symbols`` occurs."""
        state, found = 0, []
        for i, symbol in enumerate(symbols, 1):
            state = self.next[state][symbol]
            while self.length[self.link[state]] >= size:
                state = self.link[state]
            if i >= size:
                found.append(self.count[state])
        return found


class Passages:
    """The passages of a block: ``size`` windows from word ``first`` on, by anchor."""

    def __init__(self, row: dict):
        data = np.frombuffer(zstandard.decompress(row["texts"]), np.uint8)
        self.words: Words = single_spaced(find_words(data, np.r_[0, np.cumsum(row["sizes"], dtype=np.int64)]))
        hashes = word_hashes(self.words)
        n = max(len(hashes) - WINDOW + 1, 0)
        # Hashes of runs of 1, 2, 4... words.
        runs, power = [hashes], int(PLACE)
        while 2 << len(runs) <= 2 * WINDOW:
            half, last = 1 << (len(runs) - 1), runs[-1]
            runs.append(last[:-half] + last[half:] * np.uint64(power) if len(last) > half else last[:0])
            power = power * power % 2**64
        self.windows = np.zeros(n, np.uint64)
        at, factor = 0, 1
        for bit in range(len(runs) - 1, -1, -1):
            if WINDOW >> bit & 1:
                self.windows += runs[bit][at : at + n] * np.uint64(factor)
                factor = factor * pow(int(PLACE), 1 << bit, 2**64) % 2**64
                at += 1 << bit
        anchors = mixed(runs[ANCHOR.bit_length() - 1])
        # The place of the smallest anchor, the first of equals, in 1, 2, 4... places.
        best, width, wanted = np.arange(len(anchors)), 1, WINDOW - ANCHOR + 1
        while width < wanted:
            step = min(width, wanted - width)
            a, b = best[:-step], best[step:]
            best = np.where(anchors[a] <= anchors[b], a, b)
            width += step
        inside = np.zeros(n + 1, dtype=bool)
        row_of = self.words.row
        inside[:n] = row_of[:n] == row_of[WINDOW - 1 :]
        at = np.flatnonzero(inside)
        new = np.r_[True, (np.diff(at) > 1) | (np.diff(best[at]) != 0)] if len(at) else np.zeros(0, bool)
        self.first = at[new]
        self.size = np.diff(np.r_[np.flatnonzero(new), len(at)])
        self.anchor = anchors[best[self.first]]
        self.keys, self.key = np.unique(self.anchor, return_inverse=True)

    def ask(self, parts: int):
        own = np.bincount(self.key, minlength=len(self.keys))
        return [(part, self.keys[at], own[at]) for part, at in deal(self.keys, parts)]

    def totals(self, replies: list[dict], parts: int) -> np.ndarray:
        """How often the anchor of each passage occurs in the corpus."""
        total, reply = np.zeros(len(self.keys), np.int64), {r["part"]: r["counts"] for r in replies}
        for part, at in deal(self.keys, parts):
            total[at] = unpacked(reply[part], np.int64)
        return total[self.key]

    def shared(self, total: np.ndarray):
        """Keys, texts and numbers of all that may occur elsewhere; then where they lie.

        Passages come as their words; single windows of common anchors as a
        hash, with a key of their own, once for all that are equal.  They lie in
        places: the first window, the number of windows and which text it is.
        """
        some = np.flatnonzero((total > 1) & (total <= COMMON))
        start, end, text = self.words.start, self.words.end, self.words.data.tobytes()
        last = self.first[some] + self.size[some] + WINDOW - 2
        texts = [text[a:b] for a, b in zip(start[self.first[some]].tolist(), end[last].tolist())]
        common = np.flatnonzero(total > COMMON)
        single = np.repeat(self.first[common], self.size[common])
        single += np.arange(len(single)) - np.repeat(np.cumsum(self.size[common]) - self.size[common], self.size[common])
        second = np.repeat(self.anchor[common], self.size[common]) ^ self.windows[single]
        key = mixed(self.windows[single])
        order = np.lexsort((second, key))
        new = np.r_[True, (np.diff(key[order]) != 0) | (np.diff(second[order]) != 0)][: len(order)]
        which = np.empty(len(order), np.int64)
        which[order] = len(some) + np.cumsum(new) - 1
        different = order[new]
        places = (
            np.r_[self.first[some], single],
            np.r_[self.size[some], np.ones(len(single), np.int64)],
            np.r_[np.arange(len(some)), which],
        )
        return (
            np.r_[self.anchor[some], key[different]],
            texts + [h.tobytes() for h in second[different]],
            np.bincount(places[2], minlength=len(some)),
            len(some),
            places,
        )


def judge(shard: pa.Table) -> pa.Table:
    """For each text a block sent, the windows in it that occur elsewhere, as bits."""
    sent, times = [], defaultdict(lambda: defaultdict(int))
    for row in shard.to_pylist():
        texts = zstandard.decompress(row["texts"])
        ends = np.cumsum(np.frombuffer(row["lengths"], np.uint32)).tolist()
        keys = np.frombuffer(row["keys"], np.uint64).tolist()
        single = np.frombuffer(row["single"], bool).tolist()
        own = [(key, texts[a:b], s) for key, a, b, s in zip(keys, [0, *ends], ends, single)]
        for item, n in zip(own, np.frombuffer(row["own"], np.uint32).tolist()):
            times[item[0], item[2]][item[1]] += n
        sent.append(own)
    bits = {}
    for (key, single), variants in times.items():
        automaton = None
        if not single and len(variants) > 1:
            automaton = SuffixAutomaton()
            for text, n in variants.items():
                automaton.add(text.split(b" "), n)
            automaton.finish()
        for text, n in variants.items():
            if automaton is None:
                found = -1 if n > 1 else 0
            else:
                found = sum(1 << i for i, n in enumerate(automaton.occurrences(text.split(b" "), WINDOW)) if n > 1)
            bits[key, text, single] = found
    return pa.table({
        "block": shard["block"],
        "part": shard["part"],
        "repeated": pa.array([np.array([bits[item] for item in own], np.int32).tobytes() for own in sent], pa.binary()),
    })


def each_row(batches):
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def drop_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)`` of every row of ``docs``.

    ``kept`` has the words that stay, joined by one space.  Windows are judged by
    the input, so all copies of a passage go, the first included.  Null texts
    have no words; rows that repeat are separate texts.
    """
    spark, id_type = docs.sparkSession, docs.schema[doc_id].dataType
    arrow_type, path = to_arrow_type(id_type), scratch_path(docs.sparkSession, "passages")

    def pack(batches):
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column("text"), BLOCK_BYTES):
                ids = batch.column("id").slice(row, len(offsets) - 1).to_pylist()
                yield pa.RecordBatch.from_pydict({
                    "block": pa.array([number]),
                    "ids": pa.array([ids], pa.list_(arrow_type)),
                    "sizes": pa.array([np.diff(offsets).tolist()], pa.list_(pa.int64())),
                    "texts": pa.array([zstandard.compress(data.tobytes())], pa.binary()),
                })
                number += 1

    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    packed = rows.mapInArrow(pack, f"block long, ids array<{id_type.simpleString()}>, sizes array<long>, texts binary")
    packed.write.parquet(f"{path}/blocks")
    blocks = spark.read.parquet(f"{path}/blocks")
    total = F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)
    parts = (blocks.agg(F.sum(total)).first()[0] or 0) // SHARD_BYTES + 1

    asked = blocks.mapInArrow(lambda b: (question(row["block"], Passages(row).ask(parts)) for row in each_row(b)), ASKED)
    anchors = add_up(asked).groupBy("block").agg(F.collect_list(F.struct("part", "counts")).alias("anchors"))

    def send(batches):
        for row in each_row(batches):
            passages = Passages(row)
            keys, texts, own, n_passages, _ = passages.shared(passages.totals(row["anchors"] or [], parts))
            found = [(part, at, [texts[i] for i in at]) for part, at in deal(keys, parts)]
            yield pa.RecordBatch.from_pydict({
                "block": pa.array([row["block"]] * len(found), pa.int64()),
                "part": pa.array([part for part, _, _ in found], pa.int32()),
                "keys": pa.array([keys[at].tobytes() for _, at, _ in found], pa.binary()),
                "single": pa.array([(at >= n_passages).tobytes() for _, at, _ in found], pa.binary()),
                "own": pa.array([own[at].astype(np.uint32).tobytes() for _, at, _ in found], pa.binary()),
                "lengths": pa.array([np.array([*map(len, part)], np.uint32).tobytes() for _, _, part in found], pa.binary()),
                "texts": pa.array([zstandard.compress(b"".join(part)) for _, _, part in found], pa.binary()),
            })

    known = blocks.join(anchors, "block", "left")
    sent = known.mapInArrow(send, "block long, part int, keys binary, single binary, own binary, lengths binary, texts binary")
    verdicts = sent.groupBy("part").applyInArrow(judge, "block long, part int, repeated binary")
    verdicts = verdicts.groupBy("block").agg(F.collect_list(F.struct("part", "repeated")).alias("verdicts"))

    def remove(batches):
        for row in each_row(batches):
            passages = Passages(row)
            keys, _, _, _, (first, size, which) = passages.shared(passages.totals(row["anchors"] or [], parts))
            bits, reply = np.zeros(len(keys), np.int32), {r["part"]: r["repeated"] for r in row["verdicts"] or []}
            for part, at in deal(keys, parts):
                bits[at] = np.frombuffer(reply[part], np.int32)
            bits = bits[which]
            words = passages.words
            cover = np.zeros(len(words.start) + 1, np.int64)
            for i in range(WINDOW - ANCHOR + 1):
                at = first[(bits >> i & 1 == 1) & (i < size)] + i
                np.add.at(cover, at, 1)
                np.add.at(cover, at + WINDOW, -1)
            gone = np.cumsum(cover[:-1]) > 0
            text, stay = words.data.tobytes(), np.flatnonzero(~gone)
            per_row = np.searchsorted(stay, words.first)
            pieces = [text[a:b] for a, b in zip(words.start[stay].tolist(), words.end[stay].tolist())]
            kept = [b" ".join(pieces[a:b]) for a, b in zip(per_row.tolist(), per_row[1:].tolist())]
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(row["ids"], arrow_type),
                "n_words": words.per_row.astype(np.int64),
                "n_removed": (words.per_row - np.diff(per_row)).astype(np.int64),
                "kept": pa.array(kept, pa.binary()).cast(pa.string()),
            })

    return known.join(verdicts, "block", "left").mapInArrow(
        remove, f"doc_id {id_type.simpleString()}, n_words long, n_removed long, kept string"
    )
