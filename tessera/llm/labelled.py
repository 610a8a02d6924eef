"""Labelled training rows, learned from a bounded sample, and the folds that keep some rows unseen."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: str, folds: int) -> Column:
    """Fold of a row: crc32 of its id written as text, modulo ``folds``; rows without an id are in fold 0."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds, F.lit(0))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, id_col: str, folds: int, held_out: int,
                  sample: int) -> DataFrame:
    """(id, text, n_chars, label, fold) of labelled documents outside the held-out fold.

    About ``sample`` of them are taken, by a hash of their id, whatever the size of the tables; rows
    with a null label are left out, and of several labels of one id the largest counts.
    """
    known = (labels.filter(F.col(label).isNotNull()).groupBy(id_col).agg(F.max(label).cast("int").alias("label"))
             .withColumn("fold", fold(id_col, folds)).filter(F.col("fold") != held_out))
    share = min(1.0, sample / max(1, known.count()))
    taken = known.filter(F.pmod(F.xxhash64(id_col), F.lit(2**31)) < F.lit(int(share * 2**31)))
    return docs.select(id_col, "text", "n_chars").join(taken, id_col)
