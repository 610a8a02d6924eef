"""Ranking, numbering and top-k patterns that never funnel a whole table through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.sources.tables import stored


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Exactly ``k`` rows per group by a total order (``row_number``).

    Keeping the filter right next to the window lets Spark insert a per-task group limit before
    the shuffle, so even a hot group ships only ``k`` rows per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def top_k_with_ties(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """All rows ranked ``k`` or better with gaps after ties (``rank``)."""
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return df.withColumn(rank_col, F.rank().over(w)).filter(F.col(rank_col) <= k)


def number_rows(df: DataFrame, order: Sequence[Column | str], out_col: str = "row_no",
                partitions: int | None = None) -> DataFrame:
    """Consecutive 1-based numbers over a whole table in a total order, without a global window.

    The table is range-partitioned on the order and the partition assignment is checkpointed
    (so re-reading it is deterministic); each partition numbers its own rows, and a prefix sum
    over the per-partition counts - one small row per partition - supplies the offsets.  The order
    must be total (include a unique tie-breaker) for the numbering to be unique.
    """
    order_cols = _cols(order)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parted = (df.repartitionByRange(n, *order_cols)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint())
    local = parted.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order_cols)))
    counts = parted.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    # one row per range partition: a size bound known before execution
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn(out_col, F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local"))
            .drop("_part", "_local", "_offset"))


def sums_before(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], **sums: Column | str) -> DataFrame:
    """``df`` with one column per name in ``sums``: the total of its expression over all earlier rows of the group.

    Rows are cut into ranges of the order.  A range adds up its own rows, and a sum over the few ranges of a group supplies
    what lies before, so that no task ever orders a whole group.  The order must be total within a group.
    """
    order_cols, names = _cols(order), list(sums)
    sizes = df.withColumns({f"_of_{n}": F.col(c) if isinstance(c, str) else c for n, c in sums.items()})
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored(sizes.repartitionByRange(parts, *keys, *order_cols).withColumn("_part", F.spark_partition_id()), df.sparkSession, "ranges")
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(*keys, "_part").agg(*[F.sum(f"_of_{n}").alias(f"_of_{n}") for n in names])
    before = totals.select(*keys, "_part", *[F.coalesce(F.sum(f"_of_{n}").over(earlier), F.lit(0)).alias(f"_before_{n}") for n in names])
    within = Window.partitionBy(*keys, "_part").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    summed = ranged.withColumns({f"_within_{n}": F.coalesce(F.sum(f"_of_{n}").over(within), F.lit(0)) for n in names})
    return summed.join(before, [*keys, "_part"]).select(*df.columns, *[(F.col(f"_before_{n}") + F.col(f"_within_{n}")).alias(n) for n in names])


def rank_all(df: DataFrame, value: str) -> DataFrame:
    """``df`` with ``rank`` and ``dense_rank`` by falling ``value`` over the whole table; ties share both.

    Only the distinct values are put in order, each with its number of rows.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    ranks = sums_before(counts, [], [F.desc(value)], rank="_n", dense_rank=F.lit(1))
    return df.join(ranks.select(value, F.col("rank") + 1, F.col("dense_rank") + 1).toDF(value, "rank", "dense_rank"), value).select(
        *df.columns, "rank", "dense_rank")


def extreme_record(df: DataFrame, keys: Sequence[str], metric: Column | str, payload: Sequence[str],
                   largest: bool = True, tie_break: Sequence[Column | str] = ()) -> DataFrame:
    """The row holding each group's largest (or smallest) numeric ``metric``.

    Ties go to the smallest ``tie_break`` values.  One ``min_by`` over an ordering struct keeps the
    aggregation map-side combinable, so a hot group costs no more than a count.
    """
    m = F.col(metric) if isinstance(metric, str) else metric
    ordering = F.struct((-m if largest else m).alias("_m"), *[c.alias(f"_t{i}") for i, c in enumerate(_cols(tie_break))])
    picked = F.min_by(F.struct(*[F.col(c) for c in payload]), ordering)
    return df.filter(m.isNotNull()).groupBy(*keys).agg(picked.alias("_pick")).select(*keys, "_pick.*")


def _local_skyline(values) -> list[int]:
    """Indices of rows no other row dominates (>= everywhere and > somewhere), by a sorted sweep."""
    import numpy as np

    order = np.lexsort(values.T[::-1])[::-1]
    order = order[np.argsort(-values[order].sum(axis=1), kind="stable")]
    kept: list[int] = []
    for i in order:
        v = values[i]
        if kept:
            k = values[kept]
            if np.any(np.all(k >= v, axis=1) & np.any(k > v, axis=1)):
                continue
        kept.append(int(i))
    return kept


def skyline(df: DataFrame, id_col: str, metrics: Sequence[str]) -> DataFrame:
    """Rows not dominated by any other row on ``metrics`` (larger is better).

    Each task keeps only its local skyline (vectorised in pandas); the survivors are merged
    level by level over a quarter as many tasks each time, so no task ever receives more than the
    skylines of four tasks of the level below, and the last level yields the exact skyline.
    """
    import numpy as np
    import pandas as pd

    schema = df.select(id_col, *metrics).schema

    def local(batches):
        frames = [b for b in batches]
        if not frames:
            return
        pdf = pd.concat(frames, ignore_index=True)
        if len(pdf) == 0:
            return
        keep = _local_skyline(pdf[list(metrics)].to_numpy(dtype=np.float64))
        yield pdf.iloc[sorted(keep)]

    current = df.select(id_col, *metrics)
    parts = max(1, current.rdd.getNumPartitions())
    current = current.mapInPandas(local, schema).checkpoint()
    while parts > 1:
        parts = max(1, parts // 4)
        current = current.coalesce(parts).mapInPandas(local, schema).checkpoint()
    return current
