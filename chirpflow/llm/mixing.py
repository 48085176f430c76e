"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a share of a word budget.  A share above the source's own
size is met by whole passes over the source (epochs) first; the rest is a
weighted random selection (Efraimidis and Spirakis): each document draws an
exponential key divided by its quality weight, and the documents with the
smallest keys are taken until their sizes fill the budget.

Keys are hashes of the document id, so a rerun makes the same selection.
They are ordered in two levels: the sizes of key ranges are summed first, so
that no task has to order more than one range of one source.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from chirpflow.llm.text import unused_names, word_count

#: Key ranges of a source.  One task orders about size / KEY_RANGES documents.
KEY_RANGES = 4096


def source_targets(
    sources: DataFrame, weights: Sequence[float] = (1, 2, 3), max_epochs: int = 3
) -> DataFrame:
    """Words to take from each source.

    ``sources`` has one row per source with ``source`` and ``source_size``.
    In code point order, null last, the sources weigh ``weights``, repeating.
    All sizes together are shared out by weight.  A target stops at
    ``max_epochs`` times its source's size, and the excess is shared by
    weight among the others until none is above its own limit.
    """
    turn = (F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1)
    limit = F.col("source_size") * float(max_epochs)
    # With the sources in order of limit / weight, those that reach their
    # limit come first; `level` is what one unit of weight gets if all
    # earlier sources have reached theirs.
    order = W.orderBy(F.col("fill"), F.col("source").asc_nulls_last())
    left = F.sum("source_size").over(W.partitionBy()) - F.coalesce(
        F.sum("limit").over(order.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0)
    )
    level = left / F.sum("weight").over(order.rowsBetween(0, W.unboundedFollowing))
    full = F.col("fill") <= F.col("level")
    shared = F.max(F.when(~full, F.col("level"))).over(W.partitionBy())
    return (
        sources.withColumn("weight", weight)
        .withColumn("limit", limit)
        .withColumn("fill", F.col("limit") / F.col("weight"))
        .withColumn("level", level)
        .withColumn("target", F.when(full, F.col("limit")).otherwise(F.col("weight") * shared))
        .select("source", "source_size", "target")
    )


def mix(
    docs: DataFrame,
    doc_id: str = "doc_id",
    source: str = "source",
    size: str = "size",
    quality: Column | None = None,
    weights: Sequence[float] = (1, 2, 3),
    max_epochs: int = 3,
    seed: int = 1,
) -> DataFrame:
    """``docs`` with how much of each document the mix takes.

    Adds ``source_size``, ``target`` (of the document's source), ``epochs``
    (whole copies), ``part`` (units of one more, incomplete copy or all of
    it) and ``taken``, which is ``epochs * size + part``.  Columns of these
    names in ``docs`` are replaced.  ``size`` must not be negative; a null
    size counts as 0.  ``quality`` is a positive weight, null counts as 1:
    a document of weight 2 is as likely to come early as two documents.  A
    null source is a source.  Rows that repeat are separate documents.  The
    last document selected from a source is cut where the target is reached,
    so what is taken adds up to the target, rounded.
    """
    docs = docs.drop("source_size", "target", "epochs", "part", "taken")
    src, words, key, span, before, rest = unused_names(
        docs, "mix_source", "mix_size", "mix_key", "mix_range", "mix_before", "mix_rest"
    )
    # A uniform number above 0 and below 1 from the upper 52 bits of a hash.
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(doc_id)), 12) + 0.5) / 2.0**52
    exponential = -F.log(uniform) / F.coalesce((F.lit(1) if quality is None else quality).cast("double"), F.lit(1.0))
    keyed = (
        docs.withColumn(src, F.col(source))
        .withColumn(words, F.coalesce(F.col(size).cast("long"), F.lit(0).cast("long")))
        .withColumn(key, exponential)
        .withColumn(
            span, F.least(F.lit(KEY_RANGES - 1), F.floor((1 - F.exp(-F.col(key))) * KEY_RANGES)).cast("int")
        )
    )
    ranges = keyed.groupBy(src, span).agg(F.sum(words).alias("range_size"))
    targets = source_targets(
        ranges.groupBy(F.col(src).alias("source")).agg(F.sum("range_size").alias("source_size")),
        weights,
        max_epochs,
    )
    earlier = W.partitionBy(src).orderBy(span).rowsBetween(W.unboundedPreceding, -1)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    ranges = (
        ranges.withColumn(before, F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
        .join(targets, F.col(src).eqNullSafe(F.col("source")))
        .select(
            F.col(src).alias("range_source"),
            F.col(span).alias("range_no"),
            before,
            "source_size",
            "target",
            epochs.cast("long").alias("epochs"),
        )
        .withColumn(rest, F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long"))
    )
    within = W.partitionBy(src, span).orderBy(key, doc_id, words).rowsBetween(W.unboundedPreceding, -1)
    start = F.col(before) + F.coalesce(F.sum(words).over(within), F.lit(0))
    return (
        keyed.join(ranges, F.col(src).eqNullSafe(F.col("range_source")) & (F.col(span) == F.col("range_no")))
        .withColumn("part", F.least(F.col(words), F.greatest(F.lit(0).cast("long"), F.col(rest) - start)))
        .withColumn("taken", F.col("epochs") * F.col(words) + F.col("part"))
        .select(*docs.columns, "source_size", "target", "epochs", "part", "taken")
    )


def quality_weight(label: Column) -> Column:
    """Weight by a quality label: good (1) twice, poor (0) half as much as unlabelled."""
    return F.when(label == 1, 2.0).when(label == 0, 0.5).otherwise(1.0)


def mixed_documents(
    docs: DataFrame,
    quality: Column | None = None,
    text: str = "text",
    labelled: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """The mix of ``docs`` (``doc_id``, ``source``, ``text``) itself, in words.

    A document comes once for every copy the mix takes, or not at all.  Of an
    incomplete copy, the whole text is taken if that ends nearer to the
    source's target than leaving it out.  ``labelled`` may add the columns that
    ``quality`` needs; it is given the documents without their texts.

    The mix is made without the texts, which are only moved to meet its result.
    """
    same, size, copies, turn = unused_names(docs, "same", "size", "copies", "turn")
    # Of rows that are alike, it doesn't matter which are taken.
    columns, docs = docs.columns, docs.withColumn(same, F.xxhash64(*docs.columns))
    slim = docs.withColumn(size, word_count(F.col(text))).drop(text)
    taken = mix(slim if labelled is None else labelled(slim), size=size, quality=quality)
    more = (F.col("part") > 0) & (F.col("part") * 2 >= F.col(size))
    taken = taken.select(same, (F.col("epochs") + F.when(more, 1).otherwise(0)).alias(copies))
    taken = taken.groupBy(same).agg(F.sort_array(F.collect_list(copies)).alias(copies))
    found = docs.join(taken, same).withColumn(turn, F.row_number().over(W.partitionBy(same).orderBy(same)))
    found = found.withColumn(copies, F.get(copies, F.col(turn) - 1)).filter(F.col(copies) > 0)
    return found.withColumn(turn, F.explode(F.sequence(F.lit(1).cast("long"), F.col(copies)))).select(*columns)
