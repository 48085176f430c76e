"""The corpus operations over the tables of a folder, as ``(spark, tables_dir) -> DataFrame``.

Texts and ids are reported by digests, so that results stay small and can be
compared from run to run.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.llm import bpe, language_id, language_model, lines, mixing, neighbours, quality, repeats, search
from chirpflow.llm import simhash, text, toxicity


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def vocabulary_path() -> str:
    """The multilingual vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded to token ids, and decoded again."""
    codec = bpe.Codec(spark, vocabulary_path())
    docs = read(spark, tables_dir, "documents")
    ids = docs.select("doc_id", codec.encode(F.col("text")).alias("ids"))
    decoded = ids.withColumn("decoded", codec.decode(F.col("ids")))
    return decoded.select(
        "doc_id",
        bpe.count_ids(F.col("ids")).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def with_quality_label(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` with the ``quality`` that the labels table gives a document, or null."""
    labels = read(spark, tables_dir, "labels").groupBy(F.col("doc_id").alias("labelled")).agg(F.max("quality").alias("quality"))
    return docs.join(labels, F.col("doc_id") == F.col("labelled"), "left").drop("labelled")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document a mix with source weights 1, 2, 3 takes."""
    docs = read(spark, tables_dir, "documents").select(
        "doc_id", "source", text.word_count(F.col("text")).alias("size")
    )
    taken = mixing.mix(with_quality_label(spark, docs, tables_dir), quality=mixing.quality_weight(F.col("quality")))
    return taken.select("doc_id", "size", "source_size", "target", "taken")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in two bits or less."""
    groups = simhash.group_documents(read(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    judged = quality.judge_documents(read(spark, tables_dir, "documents"), ["doc_id"])
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which lines of each document stay when later near copies of lines go."""
    return lines.repeated_lines(read(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from two thirds of the labelled ones."""
    docs = read(spark, tables_dir, "documents").select(
        "doc_id", "text", "lang", (language_id.fold("doc_id", 3) == 1).alias("held_out")
    )
    found = language_id.predict_language(docs.drop("lang"), docs.filter("not held_out"))
    return found.select("doc_id", "held_out", "lang_pred", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return neighbours.nearest_vectors(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is to a model learnt from four fifths of them."""
    docs = read(spark, tables_dir, "documents")
    found = language_model.score_texts(docs, language_id.fold("doc_id", 5) != 1)
    return found.select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages that occur elsewhere."""
    found = repeats.drop_repeated_passages(read(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, learnt from four fifths of the labelled ones."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", (language_id.fold("doc_id", 5) == 0).alias("held_out"))
    labels = read(spark, tables_dir, "labels").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    found = toxicity.score_toxicity(docs, docs.filter("not held_out"), labels=labels)
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return found.select("doc_id", "held_out", "score", predicted, F.size("offending").alias("n_offending"))


def matching_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search.search(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
