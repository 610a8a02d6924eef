"""Grouping, profiling and reshaping patterns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def symmetrize(df: DataFrame, sides: Sequence[dict[str, Column | str]]) -> DataFrame:
    """One output row per party of a multi-party record, in a single scan.

    ``sides`` lists, per party, the output column -> expression mapping; every mapping must
    produce the same output names.  Built on ``inline(array(struct, ...))`` so no union re-reads
    the input.
    """
    names = list(sides[0].keys())
    structs = [F.struct(*[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in side.items()])
               for side in sides]
    return df.select(F.inline(F.array(*structs))).select(*names)


def distinct_count(col: str | Column) -> Column:
    """Exact distinct count for small per-group sets (a career's teams, a roster's seasons).

    ``size(collect_set())`` aggregates partially like any other aggregate and avoids the row
    expansion Spark uses when one aggregation holds several ``count(DISTINCT)``.  Use only where
    the per-group set size is bounded by the domain.
    """
    return F.size(F.collect_set(col)).cast("bigint")


def value_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Rows per (keys, value): the compact form every exact profile below is computed from."""
    return df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_cnt"))


def discrete_percentiles_from_counts(counts: DataFrame, keys: Sequence[str], value: str,
                                     percents: Sequence[int], count_col: str = "_cnt") -> DataFrame:
    """Discrete percentiles (smallest v with at least P% of non-null values <= v) from value counts.

    Integer arithmetic (``100 * cumulative >= P * n``) avoids floating-point boundary errors.
    ``counts`` holds one row per distinct value, so the window here runs over distinct values,
    never over raw rows.
    """
    nn = counts.filter(F.col(value).isNotNull())
    w_cum = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    w_all = Window.partitionBy(*keys)
    cum = nn.select(*keys, value,
                    F.sum(count_col).over(w_cum).alias("_cum"),
                    F.sum(count_col).over(w_all).alias("_n"))
    aggs = [F.min(F.when(F.col("_cum") * 100 >= F.col("_n") * p, F.col(value))).alias(f"p{p:02d}")
            for p in percents]
    return cum.groupBy(*keys).agg(*aggs)


def cube_totals(df: DataFrame, dims: Sequence[str], aggs: Sequence[Column], unknown: str = "unknown",
                relabel: Sequence[str] = ()) -> DataFrame:
    """Subtotals over every subset of ``dims`` with a ``grouping_id`` bitmask.

    Real nulls in ``relabel`` dimensions are renamed first so that a null in the output always
    means "rolled up".
    """
    prepared = df
    for d in relabel:
        prepared = prepared.withColumn(d, F.coalesce(F.col(d), F.lit(unknown)))
    return prepared.cube(*dims).agg(*aggs, F.grouping_id().cast("int").alias("grouping_id"))
