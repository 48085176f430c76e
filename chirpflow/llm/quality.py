"""Rule-based quality filtering of documents, cheapest useful rule first.

``text_statistics`` counts what the rules look at.  ``rank_rules`` times every
rule on a bounded sample and measures how much it rejects there;
``passes`` chains the rules in the order of rejections per second, so that
most bad documents meet few rules.  The order changes the cost, never the
verdict: a document is kept if no rule rejects it.
"""

from __future__ import annotations

import time
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpflow.llm.text import SPACE, SPACES
from chirpflow.operators.evaluate import derive

#: Words of a window that must not come twice.
WINDOW = 8


def text_statistics(docs: DataFrame, keep: Sequence[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` and counts of each whole text, null as empty.

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``, characters
    of ``#*$%&|<>``; ``n_lines``, lines with a word; ``n_dup_lines``, those equal
    to an earlier line; ``n_repeat_words``, words in windows of 8 words that the
    text holds more than once, the first time included.  ``keep`` must not hold
    these names.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(body, F.lit(SPACES))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(rf"[^{SPACE[1:]}"))
    counts = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines"]
    first = derive(
        docs.withColumn("statistics_text", body),
        keep,
        {
            "words": F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
                F.split(trimmed, rf"{SPACE}+")
            ),
            "word_chars": F.length(F.regexp_replace(body, rf"{SPACE}+", "")).cast("long"),
            "n_symbols": F.length(F.regexp_replace(body, r"[^#*$%&|<>]+", "")).cast("long"),
            "lines": lines,
        },
    )
    hashes = F.when(
        F.size("words") > WINDOW,
        F.transform(
            F.sequence(F.lit(1), F.size("words") - (WINDOW - 1)),
            lambda i: F.xxhash64(F.slice(F.col("words"), i, F.lit(WINDOW))),
        ),
    )
    second = derive(
        first,
        [*keep, "word_chars", "n_symbols"],
        {
            "n_words": F.size("words").cast("long"),
            "n_lines": F.size("lines").cast("long"),
            "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
            "windows": hashes,
        },
    )
    # Only texts that repeat a window have theirs sorted: equal ones are then neighbours.
    third = derive(
        second,
        [*keep, *counts],
        {
            "windows": F.when(
                F.size(F.array_distinct("windows")) < F.size("windows"),
                F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
            )
        },
    )
    around = lambda w, k, step: F.coalesce(w["h"] == F.get(F.col("windows"), k + step)["h"], F.lit(False))
    repeated = F.transform(
        F.filter("windows", lambda w, k: around(w, k, -1) | around(w, k, 1)), lambda w: w["i"]
    )
    # Each repeated window adds the words that the one before it doesn't reach.
    covered = F.aggregate(
        F.sort_array(repeated),
        F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last")),
        lambda seen, i: F.struct(
            (seen["words"] + F.least(F.lit(WINDOW), i - seen["last"])).alias("words"), i.alias("last")
        ),
        lambda seen: seen["words"],
    )
    return third.select(*keep, *counts, F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def base_failed() -> Column:
    """Too short, or too much of it repeated."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def rejection_rules(text: str = "text") -> dict[str, Column]:
    """Rules on ``text_statistics`` and the text; true rejects the document."""
    letters = lambda pattern: F.length(F.regexp_replace(F.col(text), pattern, ""))
    return {
        "symbols for words": 10 * F.col("n_symbols") > F.col("n_words"),
        "repeated lines": 2 * F.col("n_dup_lines") > F.col("n_lines"),
        "odd word length": (F.col("word_chars") < 2 * F.col("n_words"))
        | (F.col("word_chars") > 20 * F.col("n_words")),
        "capital letters": 2 * letters(r"[^\p{Lu}]+") > letters(r"[^\p{L}]+"),
        "few letters": 2 * letters(r"[^\p{L}\p{M}]+") < F.col("word_chars"),
    }


def rank_rules(docs: DataFrame, rules: Mapping[str, Column], sample_rows: int = 1000) -> list[str]:
    """Names of ``rules`` by documents rejected per second, most first.

    Each rule runs alone over the same sample of at most ``sample_rows`` rows
    of ``docs``.
    """
    spark = docs.sparkSession
    sample = spark.createDataFrame(docs.limit(sample_rows).collect(), docs.schema).repartition(1).cache()
    sample.count()
    gain = {}
    for name, rule in rules.items():
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(rule)).first()[0]
        gain[name] = rejected / (time.perf_counter() - began)
    sample.unpersist()
    return sorted(gain, key=lambda name: -gain[name])


def passes(rules: Mapping[str, Column], order: Sequence[str]) -> Column:
    """True if no rule rejects the row; later rules run only where earlier ones pass."""
    verdict = F.when(F.coalesce(rules[order[0]], F.lit(False)), False)
    for name in order[1:]:
        verdict = verdict.when(F.coalesce(rules[name], F.lit(False)), False)
    return verdict.otherwise(True)


def judge_documents(docs: DataFrame, keep: Sequence[str], text: str = "text") -> DataFrame:
    """``text_statistics`` of each row with ``base_failed`` and ``kept``.

    Null and empty texts fail.  Equal texts get equal verdicts.
    """
    docs = docs.select(*keep, *([] if text in keep else [text]))
    body = "judged_text"
    measured = lambda rows: text_statistics(
        rows.withColumn(body, F.coalesce(F.col(text), F.lit(""))), [*keep, body], body
    )
    rules = rejection_rules(body)
    order = rank_rules(measured(docs.sample(SAMPLE_SHARE, seed=1).limit(SAMPLE_ROWS)), rules, SAMPLE_ROWS)
    judged = measured(docs).withColumn("base_failed", base_failed())
    return judged.withColumn("kept", ~F.col("base_failed") & F.when(~F.col("base_failed"), passes(rules, order))).drop(body)


#: The rules are timed on at most so many rows, drawn from this share of all.
SAMPLE_ROWS = 500
SAMPLE_SHARE = 0.05
