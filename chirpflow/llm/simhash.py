"""Near-duplicate documents by SimHash and covering hash tables.

A document's fingerprint has a bit set where more than half of its shingles'
hashes have it set.  Documents are linked if their fingerprints differ in at
most two bits, and a component of linked documents is one group.

Candidates come from covering tables: each bit of a fingerprint belongs to one
of seven classes, numbered by the non-zero vectors of three bits, and table v
compares the classes whose number has an odd number of bits in common with v.
Two differing bits always leave a v that compares neither, so every pair
within two bits meets in some table.  Documents that meet aren't paired up,
however many there are.  Each names the fingerprints within one bit of its
own, in places its tables don't compare; two fingerprints within two bits
name a common one, and whoever names the same one is within two bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpflow.llm.components import connected_components
from chirpflow.llm.text import LOWER, find_words, single_spaced, text_blocks
from chirpflow.session import work_dir

SHINGLE_WORDS = 3
SEED = 42
#: Rows: the values of a byte; columns: its bits, lowest first.
BYTE_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def fingerprints(texts: pa.Array) -> pa.Array:
    """64-bit SimHash of each text; 0 for one without words, or null."""
    found = np.zeros(len(texts), dtype=np.uint64)
    for row, data, offsets in text_blocks(texts):
        found[row : row + len(offsets) - 1] = block_fingerprints(LOWER[data], offsets)
    return pa.array(found.view(np.int64))


def block_fingerprints(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    words = single_spaced(find_words(data, offsets))
    per_row = np.where(words.per_row, np.maximum(words.per_row - (SHINGLE_WORDS - 1), 1), 0)
    row = np.repeat(np.arange(len(per_row)), per_row)
    # A row's shingles start at its first words, one after the other.
    first = words.first[row] + np.arange(len(row)) - (np.cumsum(per_row) - per_row)[row]
    last = np.minimum(first + SHINGLE_WORDS, words.first[row + 1]) - 1
    text, digest = words.data.tobytes(), xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(text[a:b], SEED) for a, b in zip(words.start[first].tolist(), words.end[last].tolist())),
        dtype=np.uint64,
        count=len(row),
    )
    bits = np.zeros((len(per_row), 64), dtype=np.uint64)
    for byte in range(8):
        value = (hashes >> np.uint64(8 * byte)).astype(np.uint8)
        seen = np.bincount(row * 256 + value, minlength=256 * len(per_row)).reshape(-1, 256)
        bits[:, 8 * byte : 8 * byte + 8] = 2 * (seen @ BYTE_BITS) > per_row[:, None]
    return (bits << np.arange(64, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)


def table_masks() -> list[int]:
    """Bits that each of the seven tables compares, as signed 64-bit integers."""
    masks = []
    for v in range(1, 8):
        mask = sum(1 << bit for bit in range(64) if ((bit % 7 + 1) & v).bit_count() % 2)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return masks


def group_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, simhash, component_id)`` of every row.

    ``component_id`` is the smallest id reachable over links, itself included.
    Texts that are null or have no word share fingerprint 0, and are linked
    like any others.  Ids should be unique and not null; rows that repeat an
    id are linked by it.
    """
    simhash = F.arrow_udf(fingerprints, "long")
    prints = docs.select(F.col(doc_id).alias("doc_id"), simhash(F.col(text)).alias("simhash"))
    work_dir(docs.sparkSession)
    prints = prints.checkpoint()
    # Equal fingerprints are one node, named by their smallest id.
    nodes = prints.groupBy("simhash").agg(F.min("doc_id").alias("node"))
    component = connected_components(links_within_two_bits(nodes)).withColumnRenamed("node", "linked")
    named = nodes.join(component, F.col("node") == F.col("linked"), "left").select(
        "simhash", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(named, "simhash").select("doc_id", "simhash", "component_id")


def links_within_two_bits(nodes: DataFrame) -> DataFrame:
    """Pairs of ids that join all fingerprints at most two bits apart.

    ``nodes`` has distinct ``simhash`` and their ``node`` ids.
    """
    tables = F.array(
        *[
            F.struct(F.lit(i).alias("table"), F.col("simhash").bitwiseAND(F.lit(mask)).alias("key"), F.lit(~mask).alias("free"))
            for i, mask in enumerate(table_masks())
        ]
    )
    entries = nodes.select("node", "simhash", F.inline(tables))
    met = entries.groupBy("table", "key").agg(F.count("*").alias("n")).filter("n > 1").drop("n")
    free = entries.join(met, ["table", "key"]).groupBy("node", "simhash").agg(F.bit_or("free").alias("free"))
    near = free.select("node", F.explode(one_bit_away(F.col("simhash"), F.col("free"))).alias("near"))
    # At most 65 different fingerprints are within one bit of another.
    groups = near.groupBy("near").agg(F.collect_set("node").alias("nodes")).filter(F.size("nodes") > 1)
    return groups.select(F.array_min("nodes").alias("a"), F.explode("nodes").alias("b")).filter("a < b")


def one_bit_away(simhash: Column, free: Column) -> Column:
    """The fingerprint itself, and with each single bit of ``free`` flipped."""
    bits = F.array(*[F.lit(1 << bit if bit < 63 else -(1 << 63)) for bit in range(64)])
    flips = F.filter(bits, lambda bit: free.bitwiseAND(bit) != 0)
    return F.concat(F.array(simhash), F.transform(flips, lambda bit: simhash.bitwiseXOR(bit)))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with only the document of the smallest id of each group.

    Rows that repeat an id stay or go together; rows without an id stay.
    """
    groups = group_documents(docs, doc_id, text)
    others = groups.filter("doc_id > component_id").select(F.col("doc_id").alias(doc_id)).distinct()
    return docs.join(others, doc_id, "left_anti").select(*docs.columns)
