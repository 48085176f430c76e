"""Which documents are toxic, and which of their sentences make them so.

Labels mark whole documents, but a few sentences decide.  Every sentence has a
probability of its own, from the words in it, and a document is toxic unless
none of its sentences is: a noisy-or.  A leak stands for labels that no sentence
explains, so that long texts don't become suspect by their length.  All
parameters are learnt together from document labels; afterwards the sentences
of high probability are the offending ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from chirpflow.llm.text import LOWER, find_words, text_blocks, word_hashes

#: Labelled documents the model learns from, and bytes of text they may have together.
TRAINING_DOCS = 6_000
TRAINING_BYTES = 32_000_000
#: A word counts if toxic documents have it oftener than chance allows: the likelihood ratio
#: (the G statistic) of its count in toxic and other documents.
LEAST_EVIDENCE = 45.0
#: Words share weights by a hash of so many bits.
BITS = 18
STEPS = 200
RATE = 0.1

#: Byte to byte: letters to lower case, digits and signs to blanks.
LETTERS = np.where([b >= 128 or chr(b).isalpha() for b in range(256)], LOWER, ord(" ")).astype(np.uint8)
ENDS_SENTENCE = np.isin(np.arange(256), [ord(c) for c in ".!?\n"])


@dataclass
class Sentences:
    """The sentences of a block of texts that have a word; ``first`` is the first word of each."""

    bucket: np.ndarray  # of each word
    first: np.ndarray
    text: np.ndarray  # row of each sentence
    start: np.ndarray  # in bytes
    end: np.ndarray


def find_sentences(data: np.ndarray, offsets: np.ndarray) -> Sentences:
    words = find_words(LETTERS[data], offsets)
    bucket = (word_hashes(words) >> np.uint64(64 - BITS)).astype(np.int64)
    row, before = words.row, np.cumsum(ENDS_SENTENCE[data])[words.start] if len(words.start) else words.start
    first = np.flatnonzero(np.r_[True, (np.diff(row) != 0) | (np.diff(before) != 0)]) if len(row) else row
    last = np.r_[first[1:], len(row)] - 1 if len(row) else first
    return Sentences(bucket, first, row[first], words.start[first], words.end[last])


@dataclass
class Model:
    weights: np.ndarray  # of each bucket
    bias: float
    leak: float

    def sentence_scores(self, found: Sentences) -> np.ndarray:
        if not len(found.first):
            return np.zeros(0)
        return sigmoid(np.add.reduceat(self.weights[found.bucket], found.first) + self.bias)

    def text_scores(self, found: Sentences, scores: np.ndarray, texts: int) -> np.ndarray:
        clean = np.bincount(found.text, np.log1p(-np.minimum(scores, 1 - 1e-12)), texts)
        return 1 - (1 - self.leak) * np.exp(clean)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def evidence(toxic: np.ndarray, docs: np.ndarray, share: float) -> np.ndarray:
    """How surely words, in so many ``toxic`` ones of ``docs`` documents, are oftener in toxic ones than their ``share``."""
    clean = docs - toxic
    log = lambda n, expected: n * np.log(np.maximum(n, 1e-9) / expected)
    return np.where(toxic > docs * share, 2 * (log(toxic, docs * share) + log(clean, docs * (1 - share))), 0)


def learn(texts: list[bytes], toxic: np.ndarray) -> Model:
    """Parameters under which the labels are likeliest, by gradient ascent with adaptive steps."""
    offsets = np.r_[0, np.cumsum([len(text) for text in texts])].astype(np.int64)
    found = find_sentences(np.frombuffer(b"".join(texts), np.uint8), offsets)
    sizes = np.diff(np.r_[found.first, len(found.bucket)])
    used, word = np.unique(found.bucket, return_inverse=True)
    word_of, doc_of = np.divmod(np.unique(word * len(texts) + np.repeat(found.text, sizes)), len(texts))
    telling = evidence(np.bincount(word_of, toxic[doc_of], len(used)), np.bincount(word_of, minlength=len(used)), toxic.mean()) > LEAST_EVIDENCE
    local = Sentences(word, found.first, found.text, found.start, found.end)
    # The last two parameters are the bias and the leak, as log odds.
    values = np.r_[np.zeros(len(used)), -5.0, -3.0]
    moving, spread = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, STEPS + 1):
        model = Model(values[:-2], values[-2], float(sigmoid(values[-1])))
        scores = model.sentence_scores(local)
        document = np.clip(model.text_scores(local, scores, len(texts)), 1e-9, 1 - 1e-9)
        # How the likelihood grows with the log odds of any cause of a document.
        pull = np.where(toxic, (1 - document) / document, -1.0)
        by_sentence = pull[found.text] * scores
        slope = np.r_[np.bincount(word, np.repeat(by_sentence, sizes), len(used)) * telling, by_sentence.sum(), pull.sum() * model.leak]
        moving, spread = 0.9 * moving + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        values = values + RATE * (moving / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-6)
    weights = np.zeros(1 << BITS)
    weights[used] = values[:-2]
    return Model(weights, float(values[-2]), float(sigmoid(values[-1])))


def training_texts(
    examples: DataFrame, labels: DataFrame | None, doc_id: str, text: str, toxic: str
) -> tuple[list[bytes], np.ndarray]:
    """Whole texts and labels of up to ``TRAINING_DOCS`` documents of ``TRAINING_BYTES`` together, chosen by id.

    Texts only meet labels once they are chosen.
    """
    label = F.col(toxic).cast("int").alias("toxic")
    texts = examples.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), *([label] if labels is None else []))
    texts = texts.filter("text is not null")
    with_labels = lambda df: df
    if labels is not None:
        labels = labels.select(F.col(doc_id).alias("id"), label)
        with_labels = lambda df: df.join(labels, "id")
    drawn = with_labels(texts.withColumn("bytes", F.octet_length("text")).drop("text")).filter("toxic is not null")
    drawn = drawn.select("id", "toxic", "bytes")
    drawn = drawn.orderBy(F.xxhash64("id"), "id", "bytes").limit(TRAINING_DOCS)
    total = F.sum("bytes").over(W.orderBy(F.xxhash64("id"), "id", "bytes", "toxic").rowsBetween(W.unboundedPreceding, 0))
    chosen = drawn.withColumn("total", total).filter(F.col("total") <= TRAINING_BYTES).select("id").distinct()
    rows = with_labels(texts.join(F.broadcast(chosen), "id")).filter("toxic is not null").collect()
    rows = sorted((row.id, row.text.encode(), row.toxic) for row in rows)
    return [text for _, text, _ in rows], np.array([toxic == 1 for _, _, toxic in rows], dtype=bool)


def score_toxicity(
    docs: DataFrame,
    examples: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    toxic: str = "toxic",
    labels: DataFrame | None = None,
) -> DataFrame:
    """``docs`` with ``score``, how likely each text is toxic, and its ``offending`` sentences.

    Learnt from the labelled documents ``examples``; their labels may be in a
    table ``labels`` of their own, by ``doc_id``.  A null text is an empty
    one; without words, the score is that of a label no sentence explains.
    Without any example of both kinds, all scores are 0.  Existing columns of
    these names are replaced.
    """
    texts, labels = training_texts(examples, labels, doc_id, text, toxic)
    if labels.all() or not labels.any():
        return docs.withColumns({"score": F.lit(0.0), "offending": F.array().cast("array<string>")})
    models = docs.sparkSession.sparkContext.broadcast(learn(texts, labels))

    @F.arrow_udf("struct<score: double, offending: array<string>>")
    def judged(texts: pa.Array) -> pa.Array:
        model, score, offending = models.value, [], []
        for _, data, offsets in text_blocks(texts):
            found = find_sentences(data, offsets)
            sentences = model.sentence_scores(found)
            score.append(model.text_scores(found, sentences, len(offsets) - 1))
            block = [[] for _ in offsets[1:]]
            for i in np.flatnonzero(sentences >= 0.5):
                block[found.text[i]].append(data[found.start[i] : found.end[i]].tobytes().decode())
            offending += block
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(score)), pa.array(offending, pa.list_(pa.string()))], ["score", "offending"]
        )

    found = docs.withColumn("score", judged(F.col(text)))
    return found.withColumns({"offending": F.col("score.offending"), "score": F.col("score.score")})
