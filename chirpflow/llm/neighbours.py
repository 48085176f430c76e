"""Approximate search for the vectors of largest inner product.

Vectors lie in posting lists around centroids.  Centroids come from splitting a
bounded sample again and again until the parts are small, so lists are about
equally long, and a vector near the border of several lists is in each of them.
Vectors and queries find their lists through a graph of the centroids held in
memory.  A query reads the lists whose centroids are not much farther than the
nearest.

Inner products become distances by one more dimension, which gives all stored
vectors the same length.  Equal vectors are stored once, with the smallest of
their ids, and lists are read in blocks of bounded size, so neither a vector
nor a region held by a large part of the table ends up in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Vectors that centroids are fitted to, and how many of them share one.
SAMPLE, PER_LIST = 20_000, 40
#: A vector is in up to so many lists, none farther than the nearest times this.
COPIES, COPY_RATIO = 4, 1.2
#: A query reads up to so many lists, none farther than the nearest times this.
PROBES, PROBE_RATIO = 160, 1.5
#: Vectors and queries of a list that one task compares at a time.
BLOCK = 8192


@dataclass
class Centroids:
    """Centroids with a graph of near ones, searched from a few spread starts."""

    points: np.ndarray
    near: np.ndarray
    starts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, per_list: int = PER_LIST, degree: int = 16) -> Centroids:
        points = np.array(split(sample, per_list, np.random.default_rng(1)), dtype=np.float32)
        near = np.concatenate([
            np.argsort(distances(part, points), axis=1, kind="stable")[:, : degree + 1]
            for part in np.array_split(points, len(points) // 512 + 1)
        ])
        return cls(points, near, np.arange(0, len(points), max(1, len(points) // 64)))

    def search(self, vectors: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroids found and their distances, nearest first."""
        kept = min(wanted, len(self.points))
        vectors = vectors.astype(np.float32)
        found = self.starts[np.argsort(distances(vectors, self.points[self.starts]), axis=1)[:, :8]]
        best = np.full(len(vectors), np.inf)
        while True:
            found = np.concatenate([found, self.near[found[:, : max(8, wanted // 4)]].reshape(len(vectors), -1)], axis=1)
            found.sort(axis=1)
            gap = ((vectors[:, None] - self.points[found]) ** 2).sum(axis=2)
            gap[:, 1:][found[:, 1:] == found[:, :-1]] = np.inf
            order = np.argsort(gap, axis=1, kind="stable")[:, : max(kept, 8)]
            found, gap = np.take_along_axis(found, order, 1), np.take_along_axis(gap, order, 1)
            total = np.minimum(gap[:, :kept], 1e9).sum(axis=1)
            if (total >= best).all():  # no search came nearer
                return found[:, :kept], np.sqrt(gap[:, :kept])
            best = np.minimum(total, best)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances, but for rounding."""
    return (a**2).sum(axis=1)[:, None] - 2 * a @ b.T + (b**2).sum(axis=1)


def split(points: np.ndarray, per_list: int, pick: np.random.Generator) -> list[np.ndarray]:
    """Means of parts of ``points`` that hold about ``per_list`` each."""
    if len(points) <= 1.5 * per_list:
        return [points.mean(axis=0)]
    parts = min(8, -(-len(points) // per_list))
    centres = points[pick.choice(len(points), parts, replace=False)]
    for _ in range(8):
        own = distances(points, centres).argmin(axis=1)
        centres = np.array([points[own == i].mean(axis=0) if (own == i).any() else centres[i] for i in range(parts)])
    if np.bincount(own).max() == len(points):  # they can't be told apart
        return [points.mean(axis=0)]
    return [mean for i in range(parts) if (own == i).any() for mean in split(points[own == i], per_list, pick)]


def usable(embedding: Column) -> Column:
    """Vectors of finite numbers that aren't all zero."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def nearest_vectors(
    vectors: DataFrame, is_query: Column, k: int = 20, vec_id: str = "vec_id", embedding: str = "embedding"
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the k largest inner products found.

    Queries are the rows where ``is_query``; a row is no candidate for itself.
    Ties go to the smaller id, and scores are computed in double precision.
    Vectors that are null, zero or hold a null or non-finite number take no
    part, and neither do those without an id or of another length than most.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(vec_id).alias("id"), F.col(embedding).alias("v"), is_query.alias("query"))
    rows = rows.filter(F.col("id").isNotNull() & usable(F.col("v")))
    usual = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if usual is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.filter(F.size("v") == usual["size"])
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda sum, x: sum + x.cast("double") * x))
    # Of equal vectors, no result needs more than the k + 1 smallest ids.
    place = F.row_number().over(W.partitionBy("v").orderBy("id"))
    stored = rows.withColumn("place", place).filter(F.col("place") <= k + 1)
    stored = stored.groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids")).withColumn("norm", norm)
    count, longest = stored.agg(F.count("*"), F.max("norm")).first()
    sample = stored.sample(min(1.0, SAMPLE / count), seed=1).limit(2 * SAMPLE).select("v", "norm").toPandas()
    centroids = spark.sparkContext.broadcast(Centroids.fit(level(sample.v, sample.norm, longest)))

    def place_vectors(batches):
        for batch in batches:
            for part in np.array_split(np.arange(len(batch)), len(batch) // 256 + 1):
                some = batch.iloc[part]
                lists, gap = centroids.value.search(level(some.v, some.norm, longest), COPIES)
                row, column = np.nonzero(gap <= COPY_RATIO * gap[:, :1])
                yield some.iloc[row].drop(columns="norm").assign(list=lists[row, column], home=column == 0)

    lists = stored.mapInPandas(place_vectors, "v array<float>, ids array<long>, list int, home boolean")
    sizes = lists.groupBy("list").agg(F.count_if("home").alias("home"), F.count("*").alias("stored"))
    homes = np.zeros(len(centroids.value.points), dtype=np.int64)
    blocks = np.ones(len(homes), dtype=np.int64)
    for row in sizes.collect():  # one row per centroid
        homes[row["list"]], blocks[row["list"]] = row.home, -(-row.stored // BLOCK)

    def place_queries(batches):
        for batch in batches:
            for part in np.array_split(np.arange(len(batch)), len(batch) // 256 + 1):
                some = batch.iloc[part]
                found, gap = centroids.value.search(level(some.v, None, 0), PROBES)
                held = np.cumsum(homes[found], axis=1) - homes[found]
                row, column = np.nonzero((gap <= PROBE_RATIO * gap[:, :1]) | (held <= k))
                chosen = found[row, column]
                times = blocks[chosen]
                block = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                yield some.iloc[np.repeat(row, times)].assign(list=np.repeat(chosen, times), block=block)

    queries = rows.filter("query").select("id", "v").mapInPandas(place_queries, "id long, v array<float>, list int, block int")
    per_list = F.element_at(F.lit(blocks.tolist()), F.col("list") + 1)
    lists = lists.withColumn("block", F.pmod(F.hash("v"), per_list.cast("int")))

    def compare(queries: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(stored):
            b = np.stack(stored.v).astype(np.float64)
            for part in np.array_split(np.arange(len(queries)), len(queries) // 512 + 1):
                a = np.stack(queries.v.iloc[part]).astype(np.float64)
                best = np.argpartition(-(a @ b.T), min(k + 8, len(b) - 1), axis=1)[:, : k + 9]
                # The same order of additions for all: equal vectors get equal scores.
                score = (a[:, None] * b[best]).sum(axis=2)
                found.append(pd.DataFrame({
                    "query_id": np.repeat(queries.id.iloc[part].to_numpy(), best.shape[1]),
                    "ids": stored.ids.iloc[best.ravel()].to_numpy(),
                    "score": score.ravel(),
                }))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "ids": [], "score": []}, dtype=object)

    met = queries.groupBy("list", "block").cogroup(lists.groupBy("list", "block"))
    pairs = met.applyInPandas(compare, "query_id long, ids array<long>, score double")
    pairs = pairs.select("query_id", F.explode("ids").alias("vec_id"), "score").filter("query_id <> vec_id").distinct()
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return pairs.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def level(vectors: pd.Series, norm: pd.Series | None, longest: float) -> np.ndarray:
    """Vectors with a last number that gives stored ones length ``longest``; 0 for queries, which are scaled."""
    v = np.stack(vectors).astype(np.float64)
    if norm is None:
        return np.c_[v / np.linalg.norm(v, axis=1, keepdims=True), np.zeros(len(v))]
    return np.c_[v, np.sqrt(np.maximum(longest**2 - norm.to_numpy() ** 2, 0))] / longest
