"""Grouping spelling variants: words that differ by one character.

A word's bigrams are ranked from rare to common over all words.  One edit
breaks two bigrams at most, and only neighbours, so of two bigrams that don't
overlap, the pivots, a near word has at least one at nearly the same place.  The pivots are
taken from a word's three rarest bigrams, its prefix.  Of two near words, the
one whose prefix ends earlier in the ranking has a pivot within the prefix of
the other: so it is enough to look up every word's pivots among the prefixes.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpflow.session import work_dir

RUN = r"[A-Za-zÀ-ÿ]+"
#: Least length of a word, so that it has three bigrams at least, and least occurrences.
LEAST_CHARS = 5
LEAST_COUNT = 3
#: A word is a variant of a near one that is so many times as frequent.
TIMES = 2


def lower_ascii(text: Column) -> Column:
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(text, upper, upper.lower())


def frequent_words(words: DataFrame, least_chars: int = LEAST_CHARS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``(word, n)``: how often each word of a column ``word`` occurs, if that is often enough."""
    counted = words.filter(F.length("word") >= least_chars).groupBy("word").agg(F.count("*").alias("n"))
    return counted.filter(F.col("n") >= least_count)


def choose_pivots(rank: list[int], prefix: list[bool]) -> tuple[int, int]:
    """Places of the two prefix bigrams that don't overlap and are rarest together.

    ``best`` holds, for each place, the rarest prefix bigram that ends before it.
    """
    best, chosen, least = None, (0, 0), None
    for at, cost in enumerate(rank):
        if at >= 2 and prefix[at - 2] and (best is None or rank[at - 2] < rank[best]):
            best = at - 2
        if prefix[at] and best is not None and (least is None or rank[best] + cost < least):
            chosen, least = (best, at), rank[best] + cost
    return chosen


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near)``: all pairs of distinct words, in both directions, that one edit turns into each other.

    ``words`` has distinct values ``word`` of four characters or more.
    """
    bigram = lambda word: F.transform(F.sequence(F.lit(1), F.length(word) - 1), lambda i: F.substring(word, i, F.lit(2)))
    words = words.select("word", bigram(F.col("word")).alias("bigrams"))
    placed = words.select("word", F.posexplode("bigrams").alias("at", "bigram"))
    # All bigrams of an alphabet are few; the rank breaks ties of frequency.
    counts = placed.groupBy("bigram").agg(F.count("*").alias("n"))
    ranks = counts.select("bigram", F.struct("n", "bigram").alias("key")).groupBy().agg(F.sort_array(F.collect_list("key")).alias("all"))
    ranks = ranks.select(F.posexplode("all").alias("rank", "key")).select("rank", F.col("key.bigram").alias("bigram"))
    ranked = placed.join(F.broadcast(ranks), "bigram").groupBy("word").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("at", "rank"))), lambda x: x["rank"]).alias("rank")
    )
    third = F.get(F.array_sort("rank"), F.lit(2))
    # Equal bigrams belong to the prefix together.
    ranked = ranked.withColumn("prefix", F.transform("rank", lambda r: r <= third)).checkpoint()
    chars = (F.size("rank") + 1).alias("chars")

    @F.arrow_udf("array<int>")
    def pivots(rank: pa.Array, prefix: pa.Array) -> pa.Array:
        return pa.array([choose_pivots(*both) for both in zip(rank.to_pylist(), prefix.to_pylist())], pa.list_(pa.int32()))

    at, chars = F.col("at"), (F.size("rank") + 1).alias("chars")
    # An edit after a pivot leaves its place; one before it shifts it by what the length changes.
    places = F.array(*[
        F.struct((at + shift).alias("at"), (F.col("chars") + more).alias("near_chars"))
        for shift, more in ((0, 0), (0, 1), (1, 1), (0, -1), (-1, -1))
    ])
    own = ranked.select("word", chars, third.alias("last"), "rank", F.explode(pivots("rank", "prefix")).alias("at"))
    own = own.select("word", "last", F.get("rank", at).alias("key"), F.inline(places))
    others = ranked.select("word", chars, third.alias("near_last"), F.posexplode(F.arrays_zip("rank", "prefix")).alias("at", "x")).filter("x.prefix")
    others = others.select(F.col("word").alias("near"), F.col("chars").alias("near_chars"), "near_last", F.col("x.rank").alias("key"), "at")
    met = own.join(others, ["key", "at", "near_chars"]).filter((F.col("last") <= F.col("near_last")) & (F.col("word") != F.col("near")))
    pairs = met.filter("levenshtein(word, near, 1) = 1").select(F.explode(F.array(
        F.struct(F.col("word"), F.col("near")), F.struct(F.col("near").alias("word"), F.col("word").alias("near"))
    )).alias("pair"))
    return pairs.select("pair.*").distinct()


def group_variants(words: DataFrame, times: int = TIMES) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` of ``words`` (``word, n``).

    ``form`` is the near word that is most frequent, the first of several by
    code points, if it is ``times`` as frequent or more.  ``root`` is where
    following forms ends; the word itself if it has none.
    """
    work_dir(words.sparkSession)
    words = words.select("word", "n").checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = near_words(words).join(words.toDF("near", "near_n"), "near").groupBy("word").agg(best.alias("best"), F.count("*").alias("n_near"))
    found = words.join(near, "word", "left").withColumn("often", -F.col("best.rank") >= F.col("n") * times)
    found = found.select(
        "word", F.when(F.col("often"), F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(F.col("often"), -F.col("best.rank")).alias("form_n"),
    ).checkpoint()
    # Each step doubles how far a word has followed.  Forms grow in frequency, so that the way ends.
    roots = found.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.toDF("root", "next")
        further = roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = further.select("word", "root")
        if further.filter("moved").isEmpty():
            break
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
