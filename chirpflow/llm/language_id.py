"""The language of a text, by how briefly each language's model would encode it.

Every language has a tree of byte contexts of up to three bytes, learnt from
labelled documents: prediction by partial matching.  A byte is coded in the
longest context seen in the language; if it never followed there, an escape is
coded and the context loses its first byte.  Bytes that the longer context
would have coded are excluded from the shorter one, so the probabilities of all
bytes add up to one and the code lengths are exact.  The statistics are frozen
after training, so each context's code lengths are worked out once, and a text
is scored by looking up every byte.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from chirpflow.llm.text import text_blocks

ORDER = 3
#: Labelled documents that the model learns from, for each language.
DOCS_PER_LANGUAGE = 300
UNKNOWN = "und"


@dataclass
class LanguageModels:
    """Code lengths, in nats, of each symbol in each context for all languages."""

    languages: list[str]
    symbol: np.ndarray  # of each byte; 0 for bytes not seen in training
    symbols: int
    context: np.ndarray  # row of `lengths` for each possible string of ORDER symbols
    lengths: np.ndarray  # (contexts * symbols, languages)

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Code length of each text in each language: (texts, languages)."""
        size = np.diff(offsets)
        row = np.repeat(np.arange(len(size)), size)
        # Texts one after the other, each after ORDER times symbol 0.
        padded = np.zeros(len(data) + ORDER * len(size), dtype=np.int64)
        at = np.arange(len(data)) + ORDER * (row + 1)
        padded[at] = self.symbol[data]
        code = np.zeros(len(data), dtype=np.int64)
        for back in range(ORDER, 0, -1):
            code = code * self.symbols + padded[at - back]
        cell = self.context[code] * self.symbols + padded[at]
        total = np.zeros((len(size), len(self.languages)))
        if len(data):
            total[size > 0] = np.add.reduceat(self.lengths[cell], offsets[:-1][size > 0], axis=0, dtype=np.float64)
        return total


def learn(texts: dict[str, list[bytes]]) -> LanguageModels:
    """Models of the languages that ``texts`` has examples of."""
    languages = sorted(texts)
    seen = np.unique(np.frombuffer(b"".join(b"".join(texts[name]) for name in languages), np.uint8))
    symbol = np.zeros(256, dtype=np.int64)
    symbol[seen] = np.arange(1, len(seen) + 1)
    n = len(seen) + 1
    streams = [
        np.concatenate([np.zeros(ORDER, np.int64), *(np.r_[symbol[np.frombuffer(t, np.uint8)], [0] * ORDER] for t in texts[name])])
        for name in languages
    ]
    # Order by order: rows of `codes` are contexts, `share` their probabilities.
    codes, share, first_row = np.zeros(1, np.int64), np.full((1, n, len(languages)), 1 / n), 0
    context, tables = np.zeros(n**ORDER, dtype=np.int32), []
    for order in range(ORDER + 1):
        grams = []
        for stream in streams:
            code = np.zeros(len(stream) - ORDER, dtype=np.int64)
            for back in range(order, -1, -1):
                code = code * n + stream[ORDER - back : len(stream) - back]
            grams.append(np.unique(code, return_counts=True))
        now = np.unique(np.concatenate([gram // n for gram, _ in grams]))
        shorter = share[np.searchsorted(codes, now % n ** max(order - 1, 0))]
        count = np.zeros((len(now), n, len(languages)), dtype=np.float32)
        for k, (gram, times) in enumerate(grams):
            count[np.searchsorted(now, gram // n), gram % n, k] = times
        total, distinct = count.sum(axis=1, keepdims=True), (count > 0).sum(axis=1, keepdims=True)
        left = np.where(count > 0, 0, shorter)
        spare = left.sum(axis=1, keepdims=True)
        # With every symbol seen nothing can escape; without any, the shorter context decides.
        escape = np.where(spare > 0, distinct, 0)
        share = np.where(
            total > 0,
            (count + escape * left / np.where(spare > 0, spare, 1)) / np.maximum(total + escape, 1),
            shorter,
        )
        codes = now
        tables.append(-np.log(share).reshape(-1, len(languages)).astype(np.float32))
        # All longer strings that end in a context use it until a longer one is found.
        rows = (np.arange(n ** (ORDER - order))[:, None] * n**order + now).ravel()
        context[rows] = np.tile(np.arange(first_row, first_row + len(now)), n ** (ORDER - order))
        first_row += len(now)
    return LanguageModels(languages, symbol, n, context, np.concatenate(tables))


def training_texts(docs: DataFrame, text: str, lang: str, doc_id: str, per_language: int) -> dict[str, list[bytes]]:
    """Whole texts of up to ``per_language`` documents of each language, chosen by id."""
    docs = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    labelled = docs.filter("lang is not null and text is not null")
    place = F.row_number().over(W.partitionBy("lang").orderBy(F.xxhash64("id"), "id"))
    chosen = labelled.select("id", "lang").withColumn("place", place).filter(F.col("place") <= per_language)
    found: dict[str, list[bytes]] = {}
    for row in labelled.join(F.broadcast(chosen.select("id", "lang")), ["id", "lang"]).collect():
        found.setdefault(row.lang, []).append(row.text.encode())
    return {name: sorted(texts) for name, texts in found.items()}


def predict_language(
    docs: DataFrame,
    examples: DataFrame,
    text: str = "text",
    lang: str = "lang",
    doc_id: str = "doc_id",
    per_language: int = DOCS_PER_LANGUAGE,
) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, learnt from ``examples``.

    ``score`` is the probability of the predicted language if all are as likely
    beforehand.  A text that is null or has no letter is ``und`` with score 0,
    and so is every text if there are no examples.  Existing columns of these
    names are replaced.
    """
    texts = training_texts(examples, text, lang, doc_id, per_language)
    if not texts:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    models = docs.sparkSession.sparkContext.broadcast(learn(texts))

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predicted(texts: pa.Array) -> pa.Array:
        model, best, score = models.value, [], []
        for _, data, offsets in text_blocks(texts, 1 << 20):
            lengths = model.score(data, offsets)
            best.append(lengths.argmin(axis=1))
            score.append(1 / np.exp(lengths.min(axis=1, keepdims=True) - lengths).sum(axis=1))
        names = pa.array(model.languages).take(pa.array(np.concatenate(best)))
        return pa.StructArray.from_arrays([names, pa.array(np.concatenate(score))], ["lang_pred", "score"])

    has_letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    found = docs.withColumn("lang_pred", predicted(F.col(text)))
    return found.withColumns({
        "score": F.when(has_letter, F.col("lang_pred.score")).otherwise(0.0),
        "lang_pred": F.when(has_letter, F.col("lang_pred.lang_pred")).otherwise(UNKNOWN),
    })


def fold(doc_id: str, folds: int) -> Column:
    """A stable number from 0 to ``folds - 1`` for each id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds
