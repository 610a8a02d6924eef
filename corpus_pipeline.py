"""From raw documents to packed training sequences, one stage after another.

Toxic documents and documents of poor quality go, one document of each group of near-copies stays,
the sources are mixed to their weights, and what is left is packed into sequences of 4,096 tokens.
Every stage is written as Parquet and read again by the next, so a lost executor never costs more
than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import mixing, packing, quality, simhash, toxicity
from tessera.llm.jobs import THRESHOLD, tokenizer
from tessera.sources.tables import read_table, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below the threshold."""
    model = toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(toxicity.toxicity_score(F.col("text"), model) < THRESHOLD)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score reaches the threshold."""
    model = quality.fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(quality.quality_score(F.col("text"), F.col("n_chars"), model) >= THRESHOLD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-copies."""
    return simhash.keep_one_per_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as a mix takes them that is half as large again, with source weights 5, 2, 1."""
    return mixing.mixed_documents(docs, [5, 2, 1], total=1.5, most=2)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    pieces = packing.tokenized_pieces(docs, tokenizer("word_bpe_49k.json"), end_id=2, capacity=4096)
    return packing.assign_sequences(pieces.drop("ids"), 4096)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", drop_poor),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing sources to target weights", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), spark, name.replace(" ", "-"))
    return docs
