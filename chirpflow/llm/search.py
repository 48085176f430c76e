"""The documents that match each text best, by the words they share.

A shared term adds the more, the rarer it is and the more often a document has
it for its length.  These impacts are whole numbers, so that ranks don't depend
on the order of sums.

Documents are dealt to shards.  In each one, a term has a list of documents by
falling impact.  For every query the lists are read from the top, all a little
further at a time.  What has been read of a document is the least its score can
be; adding, for each list that hasn't shown it yet, the impact reached there
gives the most.  Reading ends when no document that could belong to the best,
or tie with them, has an open score.  No document is ever looked up by its id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from chirpflow.llm.spelling import lower_ascii
from chirpflow.session import scratch_path, work_dir

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Terms, with repeats, of the documents of one shard on average, and queries that are answered together.
SHARD_TERMS = 4_000_000
BLOCK_QUERIES = 1_000
#: Documents read from each list at first; the next readings are twice as long each.
FIRST_READING = 256


def terms_of(text: Column) -> Column:
    return F.regexp_extract_all(lower_ascii(text), F.lit(TERM), F.lit(0))


def best_documents(
    lists: list[tuple[np.ndarray, np.ndarray]], documents: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Documents, and scores, of the ``k`` highest scores above 0 and of all that tie with the last.

    ``lists`` holds, for each term, documents from 0 to ``documents`` - 1 and
    their impacts, which fall.
    """
    least, read, step = np.zeros(documents, dtype=np.int64), 0, FIRST_READING
    while True:
        rest = np.zeros(documents, dtype=np.int64)
        for docs, impacts in lists:
            least[docs[read : read + step]] += impacts[read : read + step]
            reached = impacts[read + step - 1] if read + step < len(docs) else 0
            if reached:
                rest += reached
                rest[docs[: read + step]] -= reached
        read, step = read + step, step * 2
        last = np.partition(least, -k)[-k] if documents > k else 0
        last = max(last, 1)
        if not ((rest > 0) & (least + rest >= last)).any():
            found = np.flatnonzero(least >= last)
            return found, least[found]


def search(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` best of ``docs`` for each of ``queries``.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and
    ``text``.  A null text has no terms.  Documents without any term of a query
    aren't found, equal scores are ranked by ``doc_id``.  Rows that repeat an
    ``item_id`` are one query; those that repeat a ``doc_id`` are documents of
    their own.
    """
    spark = docs.sparkSession
    work_dir(spark)
    sizes = docs.select(F.regexp_count("text", F.lit(TERM)).cast("long").alias("n")).filter("n > 0")
    n_docs, n_terms = sizes.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    asked = queries.select("item_id", F.explode(terms_of(F.col("text"))).alias("term")).distinct().checkpoint()
    words = asked.select("term").distinct()

    path = scratch_path(spark, "postings")
    found = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", terms_of(F.col("text")).alias("terms"))
    found = found.select("row", "doc_id", F.size("terms").cast("long").alias("n"), F.explode("terms").alias("term"))
    found.join(words, "term").groupBy("row", "doc_id", "n", "term").agg(F.count("*").alias("tf")).write.parquet(path)
    postings = spark.read.parquet(path)

    weight = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2.0 * F.col("df") + 1))).cast("long")
    weights = postings.groupBy("term").agg(F.count("*").alias("df")).select(
        "term", F.monotonically_increasing_id().alias("term_no"), weight.alias("weight")
    ).checkpoint()
    shards = max(1, -(-n_terms // SHARD_TERMS))
    blocks = max(1, -(-asked.select("item_id").distinct().count() // BLOCK_QUERIES))
    length = F.expr(f"50 + (50 * n * {n_docs}L) div {max(n_terms, 1)}L")
    impact = F.expr("weight * ((1000000000 * tf) div (1000 * tf + 20 * length))")
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    entries = postings.join(weights, "term").withColumn("length", length).select(
        F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int").alias("shard"), numbers(blocks).alias("block"),
        "row", "doc_id", "term_no", impact.alias("impact"),
    )
    lists = asked.join(weights, "term").groupBy("item_id").agg(F.collect_list("term_no").alias("terms"))
    lists = lists.select(
        numbers(shards).alias("shard"), F.pmod(F.xxhash64("item_id"), F.lit(blocks)).cast("int").alias("block"), "item_id", "terms"
    )

    def answer(entries: pd.DataFrame, lists: pd.DataFrame) -> pd.DataFrame:
        _, first, document = np.unique(entries["row"].to_numpy(), return_index=True, return_inverse=True)
        ids = entries["doc_id"].to_numpy()[first]
        impact, term = entries["impact"].to_numpy(), entries["term_no"].to_numpy()
        order = np.lexsort((-impact, term))
        document, impact, term = document[order], impact[order], term[order]
        results = []
        for item, terms in zip(lists["item_id"], lists["terms"]):
            start, end = np.searchsorted(term, terms), np.searchsorted(term, terms, "right")
            read = [(document[a:b], impact[a:b]) for a, b in zip(start, end) if a < b]
            if read:
                best, score = best_documents(read, len(ids), k)
                best = pd.DataFrame({"doc_id": ids[best], "score": score}).sort_values(["score", "doc_id"], ascending=[False, True])[:k]
                results.append(best.assign(item_id=item))
        if not results:
            return pd.DataFrame({"item_id": [], "doc_id": [], "score": []})
        return pd.concat(results)[["item_id", "doc_id", "score"]]

    keys = ["shard", "block"]
    types = dict(docs.dtypes) | dict(queries.dtypes)
    best = entries.groupBy(keys).cogroup(lists.groupBy(keys)).applyInPandas(
        answer, f"item_id {types['item_id']}, doc_id {types['doc_id']}, score long"
    )
    rank = F.row_number().over(W.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return best.select("item_id", rank.alias("rank"), "doc_id", "score").filter(F.col("rank") <= k)
