"""From raw documents to token ids: a training corpus in five stages.

Every stage takes ``(spark, docs, tables_dir)`` and works on all that the
stage before it kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.llm import bpe, lines, mixing, quality, queries, simhash
from chirpflow.session import scratch_path


def drop_poor_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return quality.judge_documents(docs, docs.columns).filter("kept").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that an earlier line makes redundant."""
    return lines.drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Copies of documents in the proportions the source weights ask for, better ones first."""
    labelled = lambda slim: queries.with_quality_label(spark, slim, tables_dir)
    mixed = mixing.mixed_documents(docs, mixing.quality_weight(F.col("quality")), labelled=labelled)
    return mixed.select(*docs.columns).withColumn("n_chars", F.length("text").cast("long"))


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packed token ids of every document."""
    ids = bpe.Codec(spark, queries.vocabulary_path()).encode(F.col("text"))
    return docs.select("doc_id", "source", ids.alias("ids")).withColumn("n_tokens", bpe.count_ids(F.col("ids")))


STAGES = [
    ("quality rules", drop_poor_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; each one's result is written and read again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"corpus-{number}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
