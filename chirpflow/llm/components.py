"""Connected components of a graph given as pairs of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpflow.session import work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)``: the smallest id each linked node can reach.

    ``links`` has two columns of ids.  Nodes are re-linked to smaller ones in
    turns, first from every node's larger neighbours, then from itself and its
    smaller ones, until every node hangs on its component's smallest id.  A
    node of very many links is only ever aggregated and joined, never gathered.
    """
    work_dir(links.sparkSession)
    a, b = (F.col(name) for name in links.columns)
    links = links.select(F.greatest(a, b).alias("big"), F.least(a, b).alias("small")).filter("big > small")
    links, state = links.distinct().checkpoint(), None
    while state != (state := summary(links)):
        both = links.unionByName(links.select(F.col("small").alias("big"), F.col("big").alias("small")))
        least = both.groupBy("big").agg(F.least(F.min("small"), F.col("big")).alias("least"))
        links = (
            both.join(least, "big").filter("small > big").select(F.col("small").alias("big"), F.col("least").alias("small"))
        ).distinct()
        least = links.groupBy("big").agg(F.min("small").alias("least"))
        down = links.join(least, "big").filter("small > least").select(F.col("small").alias("big"), F.col("least").alias("small"))
        links = down.unionByName(least.withColumnRenamed("least", "small")).distinct().checkpoint()
    roots = links.select(F.col("small").alias("node"), F.col("small").alias("component")).distinct()
    return links.select(F.col("big").alias("node"), F.col("small").alias("component")).unionByName(roots)


def summary(links: DataFrame) -> tuple:
    """Differs between two sets of links, but for a hash collision."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("big", "small"))).first())
