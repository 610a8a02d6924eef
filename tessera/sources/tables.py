"""Parquet table access by name under a base folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tessera import session


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str, *columns: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``; naming columns keeps the scan's read schema narrow."""
    session.prepare(spark)
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


def stored(df: DataFrame, spark: SparkSession, name: str, *by: str) -> DataFrame:
    """Write ``df`` under the shared work folder, split by the columns ``by``, and return the table read back from storage."""
    path = session.work_path(spark, name)
    df.write.partitionBy(*by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)  # an empty table split by columns has no files to tell its schema
