"""Scores of texts under a bigram model by deleted interpolation.

The probability of a word mixes three estimates: how often it follows the word
before it, how often it comes at all, and one share of all words and the
unknown.  The mixture depends on how frequent the word before is.  Its weights
are learnt by expectation maximisation on held-out counts: every occurrence in
the training texts is predicted from the counts without it.

Counts are looked up without any table of all words on one machine.  Texts are
packed into blocks of about a million tokens.  A block asks for each different word
and word pair it holds once, and says how often they occur in its training
texts.  Requests meet by hash, are added up, and each block gets the totals
back.  A pair found everywhere costs one number per block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from chirpflow.llm.parts import ASKED, add_up, deal, packed, question, unpacked
from chirpflow.llm.text import LOWER, PLACE, find_words, mixed, text_blocks, word_hashes
from chirpflow.session import scratch_path

#: Tokens in a block, unless one text has more.
BLOCK_TOKENS = 1_200_000
#: Different words and pairs that meet in one task, about.
KEYS_PER_PART = 1 << 21
END = np.uint64(1)
#: Steps per factor of two by which estimates are told apart when weights are learnt.
STEPS = 4
ROUNDS = 50

BLOCK_COLUMNS = "block long, ids array<{}>, training array<boolean>, sizes array<int>, words binary, tokens binary"


def pack_blocks(docs: DataFrame) -> DataFrame:
    """Blocks of documents from ``id, text, training``.

    ``words`` holds the hashes of a block's different tokens, ``tokens`` each
    token's place among them; every text ends with a token of its own.
    """

    id_type = to_arrow_type(docs.schema["id"].dataType)

    def block(number: int, ids: list, training: list, sizes: list, hashes: list) -> pa.RecordBatch:
        different, tokens = np.unique(np.concatenate(hashes), return_inverse=True)
        return pa.RecordBatch.from_pydict({
            "block": pa.array([number]),
            "ids": pa.array([ids], pa.list_(id_type)),
            "training": pa.array([training], pa.list_(pa.bool_())),
            "sizes": pa.array([sizes], pa.list_(pa.int32())),
            "words": pa.array([packed(np.diff(different, prepend=np.uint64(0)))], pa.binary()),
            "tokens": pa.array([packed(tokens.astype(np.uint32))], pa.binary()),
        })

    def pack(batches):
        number, ids, training, sizes, hashes = TaskContext.get().partitionId() << 32, [], [], [], []
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column("text"), 1 << 21):
                words, some = find_words(LOWER[data], offsets), batch.slice(row, len(offsets) - 1)
                if hashes and sum(sizes) + len(words.start) > BLOCK_TOKENS:
                    yield block(number, ids, training, sizes, hashes)
                    number, ids, training, sizes, hashes = number + 1, [], [], [], []
                tokens = np.full(len(words.start) + some.num_rows, END)
                tokens[np.arange(len(words.start)) + words.row] = word_hashes(words)
                hashes.append(tokens)
                ids += some.column("id").to_pylist()
                training += some.column("training").to_pylist()
                sizes += (words.per_row + 1).tolist()
        if hashes:
            yield block(number, ids, training, sizes, hashes)

    return docs.mapInArrow(pack, BLOCK_COLUMNS.format(docs.schema["id"].dataType.simpleString()))


class Block:
    """A packed block, with its different word pairs."""

    def __init__(self, row: dict):
        self.words = np.cumsum(unpacked(row["words"], np.uint64))
        self.tokens = unpacked(row["tokens"], np.uint32).astype(np.int64)
        self.sizes = np.array(row["sizes"])
        self.training = np.repeat(np.array(row["training"], dtype=bool), self.sizes)
        before = np.r_[self.tokens[-1:], self.tokens[:-1]]  # an end comes before each text
        pairs, self.pair = np.unique(before * len(self.words) + self.tokens, return_inverse=True)
        self.before, self.word = np.divmod(pairs, len(self.words))
        self.keys = [self.words, mixed(self.words[self.before] * PLACE + self.words[self.word])]
        self.own = [
            np.bincount(at[self.training], minlength=len(keys))
            for at, keys in zip((self.tokens, self.pair), self.keys)
        ]

    def requests(self, parts: int):
        """For words, then pairs, by part: its number and the places of its keys."""
        for kind, keys in enumerate(self.keys):
            for part, places in deal(keys, parts):
                yield kind, kind * parts + part, places

    def totals(self, replies: list[dict], parts: int) -> list[np.ndarray]:
        """Counts in all training texts of the words and of the pairs."""
        counts = [np.zeros(len(keys), dtype=np.int64) for keys in self.keys]
        reply = {r["part"]: r["counts"] for r in replies}
        for kind, part, places in self.requests(parts):
            counts[kind][places] = unpacked(reply[part], np.int64)
        return counts


def count_everywhere(blocks: DataFrame, parts: int) -> DataFrame:
    """Totals over all training texts of what each block holds; see ``parts.add_up``."""

    def ask(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                block = Block(row)
                yield question(
                    row["block"],
                    ((part, block.keys[kind][at], block.own[kind][at]) for kind, part, at in block.requests(parts)),
                )

    return add_up(blocks.mapInArrow(ask, ASKED))


def context_class(count: np.ndarray) -> np.ndarray:
    """The frequency class of a word that comes before another."""
    return np.log2(count + 1).astype(np.int64)


def estimates(before: np.ndarray, word: np.ndarray, pair: np.ndarray, n: int, different: int) -> np.ndarray:
    """Probabilities by pair, by word and by neither: (3, pairs)."""
    return np.array([pair / np.maximum(before, 1), word / max(n, 1), np.full(len(pair), 1 / (different + 1))])


def learn_weights(cells: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Mixture weights by context class: (64, 3).

    ``cells`` has a row for each class and pair of rounded ratios, of the pair
    and the word estimate to the third; see ``held_out_cells``.  Each estimate
    starts out with one success, so none gets weight 0.
    """
    ratio = np.c_[np.where(cells[:, 1:] < 0, 0, 2.0 ** (cells[:, 1:] / STEPS)), np.ones(len(cells))]
    weights = np.full((64, 3), 1 / 3)
    for _ in range(ROUNDS):
        share = weights[cells[:, 0]] * ratio
        share *= (times / share.sum(axis=1))[:, None]
        weights = np.ones((64, 3))
        np.add.at(weights, cells[:, 0], share)
        weights /= weights.sum(axis=1, keepdims=True)
    return weights


def held_out_cells(block: Block, words: np.ndarray, pairs: np.ndarray, n: int, different: int):
    """What predicts each training occurrence without itself, rounded, and how often."""
    at = np.flatnonzero(block.own[1])
    before, word = words[block.before[at]] - 1, words[block.word[at]] - 1
    by_pair, by_word, neither = estimates(before, word, pairs[at] - 1, n - 1, different)
    level = [
        np.where(p > 0, np.maximum(np.round(STEPS * np.log2(np.maximum(p, 1e-300) / neither)), 0), -1).astype(np.int64)
        for p in (by_pair, by_word)
    ]
    code = (context_class(before) * 1024 + level[0] + 1) * 1024 + level[1] + 1
    cells, of = np.unique(code, return_inverse=True)
    return cells, np.bincount(of, block.own[1][at])


def score_texts(docs: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each text's log10 probability, under the bigram model and by words alone.

    Learns from the rows where ``training`` is true.  Tokens are words in lower
    case, and one end per text.  Returns ``doc_id``, ``training``, ``n_tokens``,
    ``n_known`` (tokens that training texts have), ``train_tokens``,
    ``base_score`` (word counts with half a count added to each word and the
    unknown) and ``score``.  Null texts are empty; repeated rows count each.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "token-blocks")
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    pack_blocks(rows).write.parquet(f"{path}/blocks")
    blocks = spark.read.parquet(f"{path}/blocks")
    trained = F.aggregate(
        F.zip_with("sizes", "training", lambda size, training: F.when(training, size).otherwise(0)), F.lit(0).cast("long"), lambda a, b: a + b
    )
    tokens, n = blocks.agg(F.coalesce(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)), F.lit(0)), F.coalesce(F.sum(trained), F.lit(0))).first()
    parts = tokens // KEYS_PER_PART + 1
    count_everywhere(blocks, parts).write.parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts")
    # The first parts have the words, the others the pairs.
    different = counts.filter(F.col("part") < parts).agg(F.coalesce(F.sum("seen"), F.lit(0))).first()[0]
    replies = counts.groupBy("block").agg(F.collect_list(F.struct("part", "counts")).alias("replies"))
    answered = blocks.join(replies, "block")

    def each_block(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                block = Block(row)
                yield row, block, *block.totals(row["replies"], parts)

    def find_cells(batches):
        for _, block, words, pairs in each_block(batches):
            cells, times = held_out_cells(block, words, pairs, n, different)
            yield pa.RecordBatch.from_pydict({"cell": cells, "times": times.astype(np.int64)})

    # At most 64 classes and a few hundred levels of either estimate.
    cells = answered.mapInArrow(find_cells, "cell long, times long").groupBy("cell").agg(F.sum("times").alias("times")).toPandas()
    code = cells.cell.to_numpy(np.int64)
    weights = learn_weights(np.c_[code >> 20, (code >> 10 & 1023) - 1, (code & 1023) - 1], cells.times.to_numpy(np.float64))

    def score(batches):
        for row, block, words, pairs in each_block(batches):
            before = words[block.before]
            mix = weights[context_class(before)].T * estimates(before, words[block.word], pairs, n, different)
            first = np.cumsum(block.sizes) - block.sizes
            total = lambda values: np.add.reduceat(values, first)
            base = np.log10((words + 0.5) / (n + 0.5 * (different + 1)))
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(row["ids"], id_type),
                "training": pa.array(row["training"], pa.bool_()),
                "n_tokens": block.sizes.astype(np.int64),
                "n_known": total((words > 0)[block.tokens].astype(np.int64)),
                "train_tokens": np.full(len(first), n, np.int64),
                "base_score": total(base[block.tokens]),
                "score": total(np.log10(mix.sum(axis=0))[block.pair]),
            })

    kind = docs.schema[doc_id].dataType
    id_type = to_arrow_type(kind)
    return answered.mapInArrow(
        score,
        f"doc_id {kind.simpleString()}, training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )
