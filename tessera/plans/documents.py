"""Document corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table


def document_corpus_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents, lines, words, characters and UTF-8 bytes per language, in one aggregation."""
    d = read_table(spark, data_dir, "documents", "lang", "text").withColumn("text", F.coalesce("text", F.lit("")))
    words = F.size(F.filter(F.split(F.col("text"), r"\s+"), lambda w: w != ""))
    lines = F.when(F.col("text") == "", F.lit(0)).otherwise(F.regexp_count("text", F.lit("\n")) + 1)
    return d.groupBy("lang").agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum(lines).cast("bigint").alias("n_lines"),
        F.sum(words).cast("bigint").alias("n_words"), F.sum(F.length("text")).cast("bigint").alias("n_chars"),
        F.sum(F.octet_length("text")).cast("bigint").alias("n_bytes"))
