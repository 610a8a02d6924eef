"""Typed text sources and sinks: delimited files and fixed-width records.

Schemas are always declared, never inferred; cells that do not parse become null (permissive
mode), and tab-separated data is read with quoting off so quote characters stay data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_delimited(spark: SparkSession, path: str | Sequence[str], schema: T.StructType | str, sep: str = "\t",
                   null_value: str = "\\N", header: bool = False) -> DataFrame:
    """Typed scan of TSV, CSV or other delimited text (compressed files are read by extension)."""
    reader = (spark.read.schema(schema).option("sep", sep).option("nullValue", null_value)
              .option("header", str(header).lower()).option("mode", "PERMISSIVE"))
    if sep == "\t":
        reader = reader.option("quote", "\u0000")
    return reader.csv(path if isinstance(path, str) else list(path))


def write_delimited(df: DataFrame, path: str, sep: str = "\t", null_value: str = "\\N",
                    compression: str | None = None) -> None:
    """A folder of part files, one record per line."""
    w = df.write.option("sep", sep).option("nullValue", null_value)
    if sep == "\t":
        w = w.option("quote", "\u0000")
    if compression:
        w = w.option("compression", compression)
    w.csv(path)


def read_fixed_width(spark: SparkSession, path: str, layout: Sequence[tuple[str, int, int, str]],
                     sentinels: dict[str, str] | None = None) -> DataFrame:
    """Positional records: ``layout`` lists (name, start (1-based), width, type); a field equal to
    its sentinel (after trimming) or failing to convert is null."""
    sentinels = sentinels or {}
    line = F.col("value")
    cols = []
    for name, start, width, typ in layout:
        raw = F.trim(F.substring(line, start, width))
        if name in sentinels:
            raw = F.when(raw != sentinels[name], raw)
        cols.append(raw.try_cast(typ).alias(name))
    return spark.read.text(path).select(*cols)


def write_fixed_width(df: DataFrame, path: str, layout: Sequence[tuple[str, int, int, str]],
                      sentinels: dict[str, str] | None = None) -> None:
    """Each row padded into its positions (nulls written as their sentinel, or blanks)."""
    sentinels = sentinels or {}
    parts = []
    for name, _start, width, _typ in layout:
        v = F.col(name).cast("string")
        v = F.coalesce(v, F.lit(sentinels.get(name, "")))
        parts.append(F.rpad(F.substring(v, 1, width), width, " "))
    df.select(F.concat(*parts).alias("value")).write.text(path)
