"""Surfaces of map areas: outlines cut into slabs, the part of a slab inside a rectangle, pairs of areas, random points inside."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.hashing import uniform


def surface_slabs(edges: np.ndarray) -> list[list[float]]:
    """Cut what an odd number of outlines encloses into slabs with upright sides.

    ``edges`` holds rows (x1, y1, x2, y2).  A slab is (left, right, lower line's height at both sides,
    upper line's height at both sides).  Outlines may cross themselves and each other.
    """
    e = edges[edges[:, 0] != edges[:, 2]]
    e = np.where((e[:, 0] > e[:, 2])[:, None], e[:, [2, 3, 0, 1]], e)

    def height(rows: np.ndarray, x: np.ndarray | float) -> np.ndarray:
        share = (x - rows[:, 0]) / (rows[:, 2] - rows[:, 0])
        return rows[:, 1] * (1 - share) + rows[:, 3] * share

    stops = [e[:, 0], e[:, 2]]
    for i, row in enumerate(e):
        near = e[i + 1:][(e[i + 1:, 0] < row[2]) & (e[i + 1:, 2] > row[0])]
        own = np.broadcast_to(row, near.shape)
        left, right = np.maximum(near[:, 0], row[0]), np.minimum(near[:, 2], row[2])
        before, after = height(near, left) - height(own, left), height(near, right) - height(own, right)
        crossed = before * after < 0
        stops.append((left + (right - left) * before / np.where(crossed, before - after, 1))[crossed])
    slabs = []
    x = np.unique(np.concatenate(stops))
    for left, right in zip(x[:-1], x[1:]):
        across = e[(e[:, 0] <= left) & (e[:, 2] >= right)]
        at_left, at_right = height(across, left), height(across, right)
        order = np.argsort(at_left + at_right, kind="stable")
        slabs += [[left, right, at_left[a], at_right[a], at_left[b], at_right[b]] for a, b in zip(order[::2], order[1::2])]
    return slabs


def area_slabs(areas: DataFrame) -> DataFrame:
    """One row per slab of each area (area_id, edges): its sides and its lines' heights there."""
    @F.arrow_udf("array<array<double>>")
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([surface_slabs(_edge_array(edges.as_py())) for edges in batch], pa.list_(pa.list_(pa.float64())))

    names = ["left", "right", "low_left", "low_right", "high_left", "high_right"]
    return (areas.select("area_id", F.explode(cut("edges")).alias("_s"))
            .select("area_id", *[F.col("_s")[i].alias(name) for i, name in enumerate(names)]))


def surface_within(west: Column, east: Column, south: Column, north: Column) -> Column:
    """Surface of a slab (columns of :func:`area_slabs`) inside a rectangle."""
    left, right = F.greatest("left", west), F.least("right", east)

    def mean_height(at_left: str, at_right: str) -> Column:
        """Mean height above ``south`` of a line held between ``south`` and ``north``."""
        height = lambda x: F.col(at_left) + (F.col(at_right) - F.col(at_left)) * ((x - F.col("left")) / (F.col("right") - F.col("left")))
        low, high = F.least(height(left), height(right)), F.greatest(height(left), height(right))
        under = lambda y: F.when(high > low, F.greatest(F.lit(0.0), F.least(F.lit(1.0), (y - low) / (high - low)))).otherwise((y > low).cast("double"))
        held = lambda y: F.greatest(south, F.least(north, y)) - south
        return (1 - under(north)) * (north - south) + (under(north) - under(south)) * (held(low) + held(high)) / 2

    return F.when(right > left, (right - left) * (mean_height("high_left", "high_right") - mean_height("low_left", "low_right"))).otherwise(0.0)


def _edge_array(edges: list[dict] | None) -> np.ndarray:
    return np.array([(e["x1"], e["y1"], e["x2"], e["y2"]) for e in edges or ()], dtype=float).reshape(-1, 4)


def slabs_extent(slabs: list[list[float]]) -> float:
    s = np.array(slabs, dtype=float).reshape(-1, 6)
    return float(((s[:, 1] - s[:, 0]) * (s[:, 4] + s[:, 5] - s[:, 2] - s[:, 3])).sum() / 2)


def outlines_meet(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether any edge of one outline has a point in common with an edge of the other."""
    side = lambda e, x, y: np.sign((e[..., 2] - e[..., 0]) * (y - e[..., 1]) - (x - e[..., 0]) * (e[..., 3] - e[..., 1]))
    for start in range(0, len(a), 256):
        e, f = a[start:start + 256, None], b[None]
        near = np.ones((e.shape[0], len(b)), dtype=bool)
        for i in (0, 1):
            near &= (np.minimum(e[..., i], e[..., i + 2]) <= np.maximum(f[..., i], f[..., i + 2]))
            near &= (np.minimum(f[..., i], f[..., i + 2]) <= np.maximum(e[..., i], e[..., i + 2]))
        apart = (side(e, f[..., 0], f[..., 1]) * side(e, f[..., 2], f[..., 3]) > 0) | (side(f, e[..., 0], e[..., 1]) * side(f, e[..., 2], e[..., 3]) > 0)
        if (near & ~apart).any():
            return True
    return False


def relate_surfaces(a: np.ndarray, b: np.ndarray, tolerance: float = 1e-9) -> tuple[str | None, float]:
    """How the surfaces inside two sets of edges lie to each other, and the extent of their common part.

    What an odd number of all edges encloses is the part of just one surface, which leaves the common part.
    """
    own, other = slabs_extent(surface_slabs(a)), slabs_extent(surface_slabs(b))
    if min(own, other) <= 0:
        return None, 0.0
    shared = (own + other - slabs_extent(surface_slabs(np.vstack([a, b])))) / 2
    all_of_a, all_of_b = shared >= own * (1 - tolerance), shared >= other * (1 - tolerance)
    if all_of_a or all_of_b:
        return "equal" if all_of_a and all_of_b else "contains" if all_of_b else "within", shared
    if shared > tolerance * min(own, other):
        return "overlaps", shared
    return ("touches" if outlines_meet(a, b) else None), 0.0


def area_pairs(areas: DataFrame, cell: float = 4.0) -> DataFrame:
    """Pairs of areas (area_id, edges) with a point in common: (area_a, area_b, relation, shared), area_a < area_b.

    Areas meet in the cells of a grid that their frames reach; a pair is looked at only in the first cell
    that both frames share.
    """
    frame = {"w": "array_min(transform(edges, e -> e.x1))", "e": "array_max(transform(edges, e -> e.x1))",
             "s": "array_min(transform(edges, e -> e.y1))", "n": "array_max(transform(edges, e -> e.y1))"}
    framed = areas.filter(F.size("edges") > 0).select("area_id", "edges", *[F.floor(F.expr(v) / cell).alias(k) for k, v in frame.items()])
    placed = framed.withColumn("x", F.explode(F.sequence("w", "e"))).withColumn("y", F.explode(F.sequence("s", "n")))
    a, b = (placed.select("x", "y", *[F.col(c).alias(f"{c}_{side}") for c in ("area_id", "edges", "w", "s")]) for side in "ab")
    first = (F.col("x") == F.greatest("w_a", "w_b")) & (F.col("y") == F.greatest("s_a", "s_b"))

    @F.arrow_udf("struct<relation: string, shared: double>")
    def relate(a: pa.Array, b: pa.Array) -> pa.Array:
        found = [relate_surfaces(_edge_array(x.as_py()), _edge_array(y.as_py())) for x, y in zip(a, b)]
        return pa.array([{"relation": r, "shared": s} for r, s in found], pa.struct([("relation", pa.string()), ("shared", pa.float64())]))

    met = a.join(b, ["x", "y"]).filter(first & (F.col("area_id_a") < F.col("area_id_b"))).withColumn("_r", relate("edges_a", "edges_b"))
    return met.filter("_r.relation is not null").select(F.col("area_id_a").alias("area_a"), F.col("area_id_b").alias("area_b"), "_r.*")


def scattered_points(slabs: DataFrame, totals: DataFrame, at_once: int = 50_000) -> DataFrame:
    """As many random points (area_id, dot_no, lng, lat) inside each area as ``totals`` (area_id, n) says.

    ``slabs`` comes from :func:`area_slabs`.  A slab gets its share of the points; inside it, places follow from a
    hash of area and number, so they are the same on every run.  Large numbers are dealt out in parts.
    """
    extent = (F.col("right") - F.col("left")) * (F.col("high_left") + F.col("high_right") - F.col("low_left") - F.col("low_right")) / 2
    sized = slabs.withColumn("extent", extent).filter("extent > 0")
    in_order = Window.partitionBy("area_id").orderBy("left", "low_left", "low_right")
    whole = sized.groupBy("area_id").agg(F.sum("extent").alias("whole"), F.max(F.struct("left", "low_left", "low_right")).alias("last"))
    upto = F.sum("extent").over(in_order.rowsBetween(Window.unboundedPreceding, 0)) / F.col("whole")
    share = sized.join(whole, "area_id").join(totals.filter("n > 0"), "area_id").withColumn("upto", F.when(
        F.struct("left", "low_left", "low_right") == F.col("last"), F.col("n")).otherwise(F.least("n", F.floor(upto * F.col("n") + 0.5))))
    dealt = share.withColumn("first", F.coalesce(F.lag("upto").over(in_order), F.lit(0)) + 1).filter("first <= upto")
    parts = dealt.withColumn("start", F.explode(F.expr(f"sequence(first, upto, {at_once}L)"))).repartition("area_id", "start")
    dots = parts.withColumn("dot_no", F.explode(F.sequence("start", F.least("upto", F.col("start") + at_once - 1))))
    key = F.concat_ws("|", "area_id", "dot_no")
    # heights change evenly from one side to the other, so the share left of a point is a quadratic in its place
    at_left, at_right, u = F.col("high_left") - F.col("low_left"), F.col("high_right") - F.col("low_right"), uniform(key, "lng")
    place = u * (at_left + at_right) / (at_left + F.sqrt(at_left * at_left + u * (at_right * at_right - at_left * at_left)))
    line = lambda name: F.col(f"{name}_left") + F.col("_t") * (F.col(f"{name}_right") - F.col(f"{name}_left"))
    return dots.withColumn("_t", place).select(
        "area_id", "dot_no", (F.col("left") + F.col("_t") * (F.col("right") - F.col("left"))).alias("lng"),
        (line("low") + uniform(key, "lat") * (line("high") - line("low"))).alias("lat"))
