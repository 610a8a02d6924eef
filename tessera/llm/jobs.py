"""The jobs of this package: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import contamination, mixing, near_vectors, packing, quality, simhash, token_counts, token_files, toxicity
from tessera.llm.labelled import fold
from tessera.sources.tables import read_table, stored

THRESHOLD = 0.3


def _scored(docs: DataFrame, score, folds: int, held_out: int) -> DataFrame:
    return docs.select("doc_id", (fold("doc_id", folds) == held_out).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document, from a model that never saw the labels of one fold in four."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    model = toxicity.fit_toxicity(docs, labels, folds=4, held_out=2)
    return _scored(docs, toxicity.toxicity_score(F.col("text"), model), 4, 2)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, from a model that never saw the labels of one fold in five."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    model = quality.fit_quality(docs, labels, folds=5, held_out=0)
    return _scored(docs, quality.quality_score(F.col("text"), F.col("n_chars"), model), 5, 0)


def document_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash of every document and the smallest id among the documents linked to it."""
    groups = simhash.near_duplicate_groups(read_table(spark, base_dir, "documents", "doc_id", "text"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    docs = read_table(spark, base_dir, "documents", "doc_id", "text")
    counted = token_counts.with_token_counts(docs, tokenizer("byte_bpe_50k.json"), limit=1024)
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def document_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the token ids of all documents to seekable files and describe what reading them back gives."""
    docs = read_table(spark, base_dir, "documents", "doc_id", "text")
    files = token_files.write_token_files(docs, tokenizer("byte_bpe_50k.json"), end_id=2)
    return token_files.read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 4,096 tokens: where each piece of each document lies."""
    docs = read_table(spark, base_dir, "documents", "doc_id", "text")
    pieces = packing.tokenized_pieces(docs, tokenizer("word_bpe_49k.json"), end_id=2, capacity=4096)
    return packing.assign_sequences(pieces.drop("ids"), 4096).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document go into a mix with source weights 5, 2, 1, half as large again as the corpus."""
    docs = read_table(spark, base_dir, "documents", "doc_id", "text", "source")
    rows = stored(mixing.shuffled_rows(docs).drop("text", "source"), spark, "mix-rows")
    targets = stored(mixing.source_targets(rows, [5, 2, 1], total=1.5, most=2), spark, "mix-targets")
    taken = mixing.mix(rows, targets).groupBy("_row").agg(F.sum("words").alias("taken"))
    return rows.join(targets, "_source").join(taken, "_row", "left").select(
        "doc_id", F.col("_size").alias("size"), "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links, component and representative of every embedding, among embeddings of its label."""
    return near_vectors.link_near_vectors(read_table(spark, base_dir, "embeddings"))


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which of its items."""
    docs = read_table(spark, base_dir, "documents", "doc_id", "text")
    found = contamination.find_test_items(docs, read_table(spark, base_dir, "benchmark", "item_id", "text"))
    n_hit, items = contamination.hit_words(F.col("found.hits")), F.array_sort("found.items")
    return found.select("doc_id", F.col("found.n_words").alias("n_words"), n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.size("found.hits") > 0).alias("contaminated"))
