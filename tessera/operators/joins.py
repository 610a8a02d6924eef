"""Join patterns Spark lacks as a single operator: as-of joins and relational division."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.eventlog import join_null_safe


def asof_join(left: DataFrame, right: DataFrame, by: str, ts: str, left_id: str, right_id: str,
              payload: Sequence[str], bucket_seconds: int = 86400, out: str = "match") -> DataFrame:
    """Attach to each left row the latest right row of the same ``by`` key with ``ts`` at or
    before the left row's (ties to the larger ``right_id``), as struct column ``out``.  ``left_id``
    must identify left rows uniquely.

    Both sides are unioned and scanned in time order per (key, time bucket), so a key holding a
    large share of the rows is spread over its buckets; a row whose match lies in an earlier bucket
    takes it from a per-bucket summary carried forward over one small row per key and bucket.
    """
    secs = F.unix_micros(F.col(ts).cast("timestamp")) / 1_000_000
    r_struct = F.struct(F.col(ts).alias("ts"), F.col(right_id).alias("id"), *[F.col(c) for c in payload])
    lid_type = left.schema[left_id].dataType
    r = right.select(by, ts, F.lit(0).alias("_kind"), r_struct.alias("_r"), F.lit(None).cast(lid_type).alias("_lid"))
    left_rows = left.select(by, ts, F.lit(1).alias("_kind"), F.lit(None).cast(r.schema["_r"].dataType).alias("_r"),
                            F.col(left_id).alias("_lid"))
    u = r.unionByName(left_rows).withColumn("_bucket", F.floor(secs / bucket_seconds))
    keys = [by, "_bucket"]
    per_bucket = u.groupBy(*keys).agg(F.max("_r").alias("_bmax"))
    carried = per_bucket.select(*keys, F.last("_bmax", ignorenulls=True).over(
        Window.partitionBy(by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    w = Window.partitionBy(*keys).orderBy(ts, "_kind", F.col("_r.id")).rowsBetween(Window.unboundedPreceding, 0)
    matched = (u.withColumn("_local", F.last("_r", ignorenulls=True).over(w)).filter(F.col("_kind") == 1)
               .transform(lambda df: join_null_safe(df, carried, keys))
               .select("_lid", F.coalesce("_local", "_carry").alias(out)))
    return left.join(matched.withColumnRenamed("_lid", left_id), left_id, "left")
