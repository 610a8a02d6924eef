"""Event-log patterns: skew-tolerant sessionization, visit steps, funnels and co-occurrence pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null keys match each other (a null actor is still one actor)."""
    renamed = right.select(*[F.col(k).alias(f"_rk_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"_rk_{k}"]) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_rk_{k}" for k in keys])


def sessionize(events: DataFrame, actor: str, ts: str, gap_seconds: int, order: Sequence[str] = (),
               bucket_seconds: int = 3600) -> DataFrame:
    """Tag every event with the start time of its visit (``visit_start``).

    A new visit starts at an actor's first event and wherever the pause since the previous event
    exceeds ``gap_seconds``.  A single hot actor (a crawler holding a large share of all rows) must
    not end up sorted inside one task, so events are windowed per (actor, time bucket): the
    previous event of a bucket's first row comes from a per-bucket summary (one row per actor and
    bucket), and a visit that began in an earlier bucket inherits its start from the same small
    summary.  ``order`` lists tie-breakers after ``ts``.
    """
    t = F.col(ts)
    secs = F.unix_micros(t.cast("timestamp")) / 1_000_000
    rows = events.withColumn("_bucket", F.floor(secs / bucket_seconds))
    keys = [actor, "_bucket"]

    per_bucket = rows.groupBy(*keys).agg(F.max(ts).alias("_bmax"))
    by_actor = Window.partitionBy(actor).orderBy("_bucket")
    prev_bucket = per_bucket.select(*keys, F.lag("_bmax").over(by_actor).alias("_prev_bmax"))

    w = Window.partitionBy(*keys).orderBy(t, *[F.col(c) for c in order])
    flagged = (join_null_safe(rows, prev_bucket, keys)
               .withColumn("_prev", F.coalesce(F.lag(t).over(w), F.col("_prev_bmax")))
               .withColumn("_new", F.col("_prev").isNull()
                           | (F.col(ts) > F.col("_prev") + F.make_dt_interval(secs=F.lit(gap_seconds))))
               .withColumn("_local_start", F.last(F.when(F.col("_new"), t), ignorenulls=True).over(
                   w.rowsBetween(Window.unboundedPreceding, 0))))

    last_break = flagged.groupBy(*keys).agg(F.max(F.when(F.col("_new"), t)).alias("_blast"))
    carried = last_break.select(*keys, F.last("_blast", ignorenulls=True).over(
        by_actor.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    return (join_null_safe(flagged, carried, keys)
            .withColumn("visit_start", F.coalesce("_local_start", "_carry"))
            .drop("_bucket", "_prev_bmax", "_prev", "_new", "_local_start", "_carry"))


def funnel_depth(trail: Column, steps: Sequence[str]) -> Column:
    """How many leading funnel steps a trail reaches in order (earliest matches, gaps allowed)."""
    arr = F.array(*[F.lit(s) for s in steps])
    n = len(steps)
    return F.aggregate(trail, F.lit(0),
                       lambda acc, p: F.when((acc < n) & (p == F.element_at(arr, acc + 1)), acc + 1).otherwise(acc))


def transition_steps(trail: Column, exit_label: str = "(exit)") -> Column:
    """Adjacent (from, into) pairs of a trail, the last page stepping into ``exit_label``."""
    nxt = F.concat(F.slice(trail, 2, F.greatest(F.size(trail) - 1, F.lit(0))), F.array(F.lit(exit_label)))
    return F.arrays_zip(trail.alias("from_path"), nxt.alias("into_path"))


def co_member_pairs(members: DataFrame, group: str, member: str, *values: str, block_size: int = 1000) -> DataFrame:
    """Every two distinct members of a group once, as ``<member>_a`` < ``<member>_b``, with their ``values``.

    ``members`` must hold distinct (group, member) rows; a null group or member has no pairs.  A group of n members is
    cut into about n / ``block_size`` blocks, and each task pairs one block with another, so
    it makes at most about ``block_size`` squared pairs, however large the group is.
    """
    members = members.dropna(subset=[group, member])
    sizes = members.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / block_size).cast("int").alias("_blocks"))
    own = F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int")
    others = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    dealt = members.join(sizes, group).select(group, member, *values, own.alias("_own"), others.alias("_other"))

    def side(end: str, row: str, column: str) -> DataFrame:
        return dealt.select(group, F.col(row).alias("_row"), F.col(column).alias("_column"),
                            *[F.col(c).alias(f"{c}_{end}") for c in (member, *values)])

    pairs = side("a", "_own", "_other").join(side("b", "_other", "_own"), [group, "_row", "_column"])
    return pairs.filter(F.col(f"{member}_a") < F.col(f"{member}_b")).drop("_row", "_column")
