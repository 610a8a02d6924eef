"""Spatial joins by grid cells: distance joins, nearest sites, and Gi* hot spots.

Points are bucketed into latitude/longitude cells whose count around the globe is a whole
number, so longitude cells wrap cleanly across the antimeridian.  Only the side with a known
small size (the sites) is exploded into every cell its search disk touches; the large side is
assigned to exactly one cell, so each pair is examined once and found once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.geo import EARTH_RADIUS_M, haversine_m
from tessera.sources.tables import stored


def _grid(radius_m: float) -> tuple[int, float]:
    deg = math.degrees(radius_m / EARTH_RADIUS_M)
    n_lng = max(1, min(3600, int(360.0 // max(deg, 1e-6))))
    return n_lng, 360.0 / n_lng


def _cell_of(lng: F.Column, lat: F.Column, n_lng: int, size: float) -> F.Column:
    cx = F.pmod(F.floor((lng + 180.0) / size), F.lit(n_lng))
    cy = F.floor((lat + 90.0) / size)
    return F.struct(cx.cast("int").alias("cx"), cy.cast("int").alias("cy"))


def _disk_cells(lng: F.Column, lat: F.Column, radius_m: float, n_lng: int, size: float) -> F.Column:
    """All grid cells overlapping the spherical bounding box of a disk of ``radius_m``."""
    delta = math.degrees(radius_m / EARTH_RADIUS_M)
    lat_lo = F.greatest(F.lit(-90.0), lat - delta)
    lat_hi = F.least(F.lit(90.0), lat + delta)
    polar = (lat + delta >= 90.0) | (lat - delta <= -90.0) | F.lit(delta >= 90.0)
    ratio = F.lit(math.sin(math.radians(min(delta, 90.0)))) / F.cos(F.radians(lat))
    dlng = F.when(polar | (ratio >= 1.0), F.lit(180.0)).otherwise(F.degrees(F.asin(F.least(F.lit(1.0), ratio))))
    x_lo = F.floor((lng - dlng + 180.0) / size)
    x_hi = F.when(dlng >= 180.0, x_lo + n_lng - 1).otherwise(F.floor((lng + dlng + 180.0) / size))
    xs = F.transform(F.sequence(x_lo.cast("int"), x_hi.cast("int")), lambda x: F.pmod(x, F.lit(n_lng)))
    ys = F.sequence(F.floor((lat_lo + 90.0) / size).cast("int"), F.floor((lat_hi + 90.0) / size).cast("int"))
    return F.flatten(F.transform(ys, lambda y: F.transform(F.array_distinct(xs),
                                                           lambda x: F.struct(x.alias("cx"), y.alias("cy")))))


def distance_join(points: DataFrame, sites: DataFrame, radius_m: float,
                  p_lng: str = "lng", p_lat: str = "lat", s_lng: str = "s_lng", s_lat: str = "s_lat",
                  on: Sequence[str] = ()) -> DataFrame:
    """All (point, site) pairs within ``radius_m`` metres, with ``distance_m``, that agree in the columns ``on``.

    ``sites`` is the side exploded into cells; its other columns must not clash with ``points``.
    """
    n_lng, size = _grid(radius_m)
    p = points.withColumn("_cell", _cell_of(F.col(p_lng), F.col(p_lat), n_lng, size))
    s = sites.withColumn("_cell", F.explode(_disk_cells(F.col(s_lng), F.col(s_lat), radius_m, n_lng, size)))
    d = haversine_m(F.col(p_lng), F.col(p_lat), F.col(s_lng), F.col(s_lat))
    return (p.join(s, ["_cell", *on]).withColumn("distance_m", d).filter(F.col("distance_m") <= radius_m).drop("_cell"))


def nearest_site(points: DataFrame, sites: DataFrame, point_id: str, site_id: str, start_radius_m: float = 50_000.0,
                 p_lng: str = "lng", p_lat: str = "lat", s_lng: str = "s_lng", s_lat: str = "s_lat") -> DataFrame:
    """Each point's closest site (ties to the smallest ``site_id``) by a growing search radius.

    A nearest site found within the searched radius is final; only points with no site inside the
    radius are searched again with twice the radius, until the radius spans the globe.  Returns
    (point_id, site_id, distance_m).
    """
    remaining = points.select(point_id, p_lng, p_lat)
    found = []
    radius = start_radius_m
    max_radius = math.pi * EARTH_RADIUS_M
    while True:
        pairs = distance_join(remaining, sites.select(site_id, s_lng, s_lat), min(radius, max_radius),
                              p_lng, p_lat, s_lng, s_lat)
        best = (pairs.groupBy(point_id)
                .agg(F.min_by(F.struct(F.col(site_id).alias("s"), F.col("distance_m").alias("d")),
                              F.struct("distance_m", site_id)).alias("_b"))
                .select(point_id, F.col("_b.s").alias(site_id), F.col("_b.d").alias("distance_m"))).checkpoint()
        found.append(best)
        if radius >= max_radius:
            break
        remaining = remaining.join(best.select(point_id), point_id, "left_anti").checkpoint()
        if remaining.isEmpty():
            break
        radius *= 2
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out


def nearest_in_time(points: DataFrame, events: DataFrame, point_id: str, at: str, event_at: str, within_s: int,
                    ties: Sequence[str], allowed: Column, lng: str = "lng", lat: str = "lat", s_lng: str = "s_lng", s_lat: str = "s_lat") -> DataFrame:
    """(point_id, event, distance_m): the closest event at most ``within_s`` seconds earlier or later than each point.

    Ties go to the smaller gap in time, then to the columns ``ties``; ``allowed`` says which pairs count.
    Times are cut into slots as long as the limit, so only events of three slots meet a point.  The radius starts
    well below the distance between sites spread over the globe, since most lie closer together, and doubles for points still
    without an event until it spans the globe.  So a point meets few events beyond its closest one, however many there are.
    """
    slot = lambda c: F.floor(F.unix_timestamp(F.col(c).cast("timestamp")) / within_s)
    placed = events.filter(F.col(s_lng).isNotNull() & F.col(s_lat).isNotNull()).withColumn("_slot", slot(event_at))
    left = points.filter(F.col(lng).isNotNull() & F.col(lat).isNotNull())
    longest = math.pi * EARTH_RADIUS_M
    radius = longest / 16 / math.sqrt(1 + events.select(F.approx_count_distinct(F.struct(s_lng, s_lat))).first()[0])
    gap = F.abs(F.unix_micros(F.col(at).cast("timestamp")) - F.unix_micros(F.col(event_at).cast("timestamp")))
    found = []
    while True:
        near = left.withColumn("_slot", F.explode(F.sequence(slot(at) - 1, slot(at) + 1)))
        pairs = distance_join(near, placed, min(radius, longest), lng, lat, s_lng, s_lat, on=["_slot"])
        best = (pairs.withColumn("_gap", gap).filter((F.col("_gap") <= within_s * 1_000_000) & allowed).groupBy(point_id)
                .agg(F.min_by(F.struct(F.struct(*events.columns).alias("event"), "distance_m"), F.struct("distance_m", "_gap", *ties)).alias("_b")))
        found.append(stored(best.select(point_id, "_b.*"), points.sparkSession, "nearest-in-time"))
        left = left.join(found[-1], point_id, "left_anti")
        if radius >= longest or left.isEmpty():
            return reduce(DataFrame.unionByName, found)
        radius *= 2


def getis_ord(cells: DataFrame, x: str = "n", cx: str = "cx", cy: str = "cy") -> DataFrame:
    """Gi* per cell of the rectangle spanned by the occupied cells, empty cells counting zero.

    Neighbour sums come from exploding each occupied cell to its 3x3 block and re-aggregating;
    the rectangle itself (bounded by the grid) supplies the empty cells and the edge weights.
    """
    b = cells.agg(F.min(cx).alias("x0"), F.max(cx).alias("x1"), F.min(cy).alias("y0"), F.max(cy).alias("y1"),
                  F.sum(F.col(x).cast("double")).alias("sx"), F.sum(F.col(x).cast("double") ** 2).alias("sxx"))
    area = b.select(F.explode(F.sequence("x0", "x1")).alias(cx), "y0", "y1", "x0", "x1", "sx", "sxx").select(
        cx, F.explode(F.sequence("y0", "y1")).alias(cy), "x0", "x1", "y0", "y1", "sx", "sxx")
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    spread = (cells.select(cx, cy, x, F.explode(offsets).alias("_o"))
              .select((F.col(cx) + F.col("_o.dx")).alias(cx), (F.col(cy) + F.col("_o.dy")).alias(cy), x)
              .groupBy(cx, cy).agg(F.sum(x).alias("_nb")))
    n_cells = (F.col("x1") - F.col("x0") + 1) * (F.col("y1") - F.col("y0") + 1)
    w = ((F.least(F.col(cx) + 1, F.col("x1")) - F.greatest(F.col(cx) - 1, F.col("x0")) + 1)
         * (F.least(F.col(cy) + 1, F.col("y1")) - F.greatest(F.col(cy) - 1, F.col("y0")) + 1))
    out = (area.join(cells.select(cx, cy, x), [cx, cy], "left").join(spread, [cx, cy], "left")
           .withColumn("_N", n_cells.cast("double")).withColumn("_W", w.cast("double"))
           .withColumn("_X", F.col("sx") / F.col("_N"))
           .withColumn("_S", F.sqrt(F.greatest(F.lit(0.0), F.col("sxx") / F.col("_N") - F.col("_X") ** 2))))
    num = F.coalesce(F.col("_nb"), F.lit(0)) - F.col("_X") * F.col("_W")
    den = F.col("_S") * F.sqrt((F.col("_N") * F.col("_W") - F.col("_W") ** 2) / (F.col("_N") - 1))
    return out.select(cx, cy, F.coalesce(F.col(x), F.lit(0)).cast("bigint").alias(x),
                      F.when(F.col("_S") > 0, F.try_divide(num, den)).alias("gi"))


def coalesce_intervals(df: DataFrame, keys: list[str], beg: str, end: str, touch: F.Column | None = None) -> DataFrame:
    """Tag each interval with the start of the merged span it belongs to (``span_beg``).

    A new span starts where an interval begins after the running maximum end of all earlier
    intervals of the group (plus ``touch``, e.g. one day, to merge touching periods).
    """
    w = Window.partitionBy(*keys).orderBy(beg, end)
    run_end = F.max(end).over(w.rowsBetween(Window.unboundedPreceding, -1))
    limit = run_end if touch is None else run_end + touch
    flagged = df.withColumn("_new", F.when(run_end.isNull() | (F.col(beg) > limit), 1).otherwise(0))
    return flagged.withColumn("_span", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "span_beg", F.min(beg).over(Window.partitionBy(*keys, "_span"))).drop("_new", "_span")
