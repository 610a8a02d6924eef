"""Sighting reports, ballparks and team travel: cleaning, grids, quadtiles, tile pyramids,
nearest-site and distance joins, hot spots, trends, shares, entropy and interval merging.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera import session
from tessera.functions import geo
from tessera.functions.hashing import composite_key, uniform
from tessera.operators import graph, grouping, spatial
from tessera.operators.grouping import symmetrize
from tessera.sources.tables import read_table, table_path

SIGHTING_SCHEMA = T.StructType([
    T.StructField("sighted_at", T.StringType()), T.StructField("reported_at", T.StringType()),
    T.StructField("location_str", T.StringType()), T.StructField("shape", T.StringType()),
    T.StructField("duration_str", T.StringType()), T.StructField("description", T.StringType()),
    T.StructField("lng", T.FloatType()), T.StructField("lat", T.FloatType()),
    T.StructField("city", T.StringType()), T.StructField("county", T.StringType()),
    T.StructField("state", T.StringType()), T.StructField("country", T.StringType()),
])

# duration units and their length in seconds, matched case-insensitively
DURATION_UNITS = {"sec": 1, "second": 1, "seconds": 1, "min": 60, "mins": 60, "minute": 60, "minutes": 60,
                  "hr": 3600, "hrs": 3600, "hour": 3600, "hours": 3600}


def sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return spark.read.schema(SIGHTING_SCHEMA).parquet(table_path(data_dir, "sightings"))


def parse_report_date(c: F.Column) -> F.Column:
    """'YYYYMMDD' (midnight), 'YYYYMM' (first of month) or ISO UTC 'YYYY-MM-DDTHH:MM:SSZ'; else null."""
    ts = (F.when(c.rlike(r"^\d{8}$"), F.try_to_timestamp(c, F.lit("yyyyMMdd")))
          .when(c.rlike(r"^\d{6}$"), F.try_to_timestamp(c, F.lit("yyyyMM")))
          .when(c.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"), F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss'Z'"))))
    return ts.cast("timestamp_ntz")


def duration_seconds(c: F.Column) -> F.Column:
    pattern = r"^~?\s*(\d+(?:\.\d+)?)\s*(?:-\s*(\d+(?:\.\d+)?))?\s*([A-Za-z]+)$"
    a = F.regexp_extract(c, pattern, 1).try_cast("double")
    b = F.regexp_extract(c, pattern, 2)
    unit = F.lower(F.regexp_extract(c, pattern, 3))
    lookup = F.create_map(*[x for k, v in DURATION_UNITS.items() for x in (F.lit(k), F.lit(float(v)))])
    value = F.when(b != "", (a + b.try_cast("double")) / 2).otherwise(a)
    return F.when(c.rlike(pattern), value * F.try_element_at(lookup, unit))


def decode_numeric_entities(c: F.Column) -> F.Column:
    """Replace every '&#N;' by the character with code point N (UTF-32 decoding of N)."""
    codes = F.array_distinct(F.regexp_extract_all(c, F.lit(r"&#(\d+);"), 1))

    def step(acc, code):
        n = code.try_cast("bigint")
        ch = F.decode(F.unhex(F.lpad(F.hex(n), 8, "0")), "UTF-32")
        return F.when((n >= 0) & (n <= 0x10FFFF), F.replace(acc, F.concat(F.lit("&#"), code, F.lit(";")), ch)).otherwise(acc)

    return F.aggregate(codes, c, step)


def clean_sightings(raw: DataFrame) -> DataFrame:
    return raw.select(
        parse_report_date(F.col("sighted_at")).alias("sighted_at"),
        parse_report_date(F.col("reported_at")).alias("reported_at"),
        F.lower(F.trim("shape")).alias("shape"),
        duration_seconds(F.col("duration_str")).alias("duration_s"),
        decode_numeric_entities(F.col("description")).alias("description"),
        F.col("lng").cast("double").alias("lng"), F.col("lat").cast("double").alias("lat"), "city", "state")


def ingest_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = sightings(spark, data_dir)
    root = session.work_path(spark, "sightings")
    ok = parse_report_date(F.col("sighted_at")).isNotNull()
    raw.filter(~ok).write.parquet(os.path.join(root, "quarantine"))
    clean_sightings(raw.filter(ok)).write.parquet(os.path.join(root, "clean"))
    return spark.read.parquet(os.path.join(root, "clean"))


def report_delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    s = sightings(spark, data_dir).select(parse_report_date(F.col("sighted_at")).alias("a"),
                                          parse_report_date(F.col("reported_at")).alias("b"))
    us = F.unix_micros(F.col("b").cast("timestamp")) - F.unix_micros(F.col("a").cast("timestamp"))
    return (s.filter(F.col("a").isNotNull() & F.col("b").isNotNull())
            .groupBy(F.floor(us / (86400 * 1_000_000)).cast("bigint").alias("delay_days"))
            .agg(F.count(F.lit(1)).alias("n_reports")))


def located(spark: SparkSession, data_dir: str) -> DataFrame:
    return (sightings(spark, data_dir).filter("abs(lng) < double('inf') and abs(lat) < double('inf')")
            .withColumn("lng", F.col("lng").cast("double")).withColumn("lat", F.col("lat").cast("double")))


def sighting_grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    s = located(spark, data_dir)
    return s.groupBy(F.floor("lng").cast("int").alias("cell_lng"), F.floor("lat").cast("int").alias("cell_lat")).agg(
        F.count(F.lit(1)).alias("n_sightings"), F.count_distinct(F.lower(F.trim("shape"))).alias("n_shapes"))


def sighting_quadtiles(spark: SparkSession, data_dir: str, zoom: int = 8) -> DataFrame:
    s = located(spark, data_dir)
    tx, ty = geo.tile_xy(F.col("lng"), F.col("lat"), zoom)
    t = s.select("lng", "lat", tx.alias("tile_x"), ty.alias("tile_y"))
    return t.select("lng", "lat", "tile_x", "tile_y", geo.quadkey(F.col("tile_x"), F.col("tile_y"), zoom).alias("quadkey"),
                    geo.packed_quadkey(F.col("tile_x"), F.col("tile_y"), zoom).alias("packed"))


def tile_pyramid(points: DataFrame, min_zoom: int, max_zoom: int, lng: str = "lng", lat: str = "lat") -> DataFrame:
    """Counts per tile at every zoom: aggregate once at the finest zoom, then roll up by quadkey prefix."""
    finest = (points.select(geo.point_quadkey(F.col(lng), F.col(lat), max_zoom).alias("qk"))
              .groupBy("qk").agg(F.count(F.lit(1)).alias("n")))
    zooms = F.sequence(F.lit(min_zoom), F.lit(max_zoom))
    return (finest.select(F.explode(zooms).alias("zoom"), "qk", "n")
            .groupBy("zoom", F.expr("substr(qk, 1, zoom)").alias("quadkey"))
            .agg(F.sum("n").alias("n_sightings")))


def sighting_tile_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    return tile_pyramid(located(spark, data_dir), 2, 10).select(F.col("zoom").cast("int"), "quadkey", "n_sightings")


def sighting_tile_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sightings per tile at every zoom, ready to draw: each tile's edges in degrees and its sightings per square kilometre."""
    edges = geo.tile_bounds(F.col("quadkey"))
    height = F.sin(F.radians("north")) - F.sin(F.radians("south"))
    surface = F.radians(F.col("east") - F.col("west")) * height * (geo.EARTH_RADIUS_M / 1000) ** 2
    return sighting_tile_pyramid(spark, data_dir).withColumns(edges).withColumn("per_km2", F.col("n_sightings") / surface)


def adaptive_sighting_tiles(spark: SparkSession, data_dir: str, capacity: int = 500, min_zoom: int = 2,
                            max_zoom: int = 12) -> DataFrame:
    """Keep a tile when its parent is over capacity (or it is at the top) and it fits (or is at the
    bottom): exactly the leaves of recursive splitting, read off the pyramid without iteration."""
    pyr = tile_pyramid(located(spark, data_dir), min_zoom, max_zoom)
    parent = pyr.select((F.col("zoom") + 1).alias("zoom"), F.col("quadkey").alias("_pq"), F.col("n_sightings").alias("_pn"))
    t = pyr.withColumn("_pq", F.expr("substr(quadkey, 1, zoom - 1)")).join(parent, ["zoom", "_pq"], "left")
    keep = (((F.col("zoom") == min_zoom) | (F.col("_pn") > capacity))
            & ((F.col("n_sightings") <= capacity) | (F.col("zoom") == max_zoom)))
    return t.filter(keep).select(F.col("zoom").cast("int"), "quadkey", "n_sightings")


def _parks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "parks")


def _located_parks(spark: SparkSession, data_dir: str) -> DataFrame:
    return (_parks(spark, data_dir).filter(F.col("lng").isNotNull() & F.col("lat").isNotNull())
            .select("park_id", F.col("lng").alias("s_lng"), F.col("lat").alias("s_lat")))


def nearest_park(spark: SparkSession, data_dir: str) -> DataFrame:
    s = located(spark, data_dir).select("location_str", "lng", "lat").withColumn("_id", F.monotonically_increasing_id())
    s = s.checkpoint()
    best = spatial.nearest_site(s.select("_id", "lng", "lat"), _located_parks(spark, data_dir), "_id", "park_id")
    return s.join(best, "_id").select("location_str", "lng", "lat", "park_id", "distance_m")


def sightings_near_parks(spark: SparkSession, data_dir: str, radius_m: float = 25_000.0) -> DataFrame:
    pairs = spatial.distance_join(located(spark, data_dir).select("lng", "lat"), _located_parks(spark, data_dir),
                                  radius_m)
    return pairs.groupBy("park_id").agg(F.count(F.lit(1)).alias("n_sightings"), F.min("distance_m").alias("min_distance_m"))


def shape_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    s = sightings(spark, data_dir).select("state", F.lower(F.trim("shape")).alias("shape"))
    return (s.filter(F.col("state").isNotNull() & F.col("shape").isNotNull())
            .groupBy("state", "shape").agg(F.count(F.lit(1)).alias("n")))


def shape_share_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    c = shape_counts(spark, data_dir)
    st = c.groupBy("state").agg(F.sum("n").alias("_st"))
    sh = c.groupBy("shape").agg(F.sum("n").alias("_sh"))
    total = c.select(F.sum("n")).scalar()
    return (c.join(st, "state").join(sh, "shape")
            .select("state", "shape", "n", (F.col("n") / F.col("_st")).alias("state_share"),
                    (F.col("_sh") / total).alias("overall_share"))
            .withColumn("lift", F.col("state_share") / F.col("overall_share")))


def shape_entropy_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    c = shape_counts(spark, data_dir)
    st = c.groupBy("state").agg(F.sum("n").alias("_n"))
    p = c.join(st, "state").withColumn("_p", F.col("n") / F.col("_n"))
    per = p.groupBy("state").agg(
        F.first("_n").alias("n"), F.count(F.lit(1)).alias("n_shapes"),
        (-F.sum(F.col("_p") * F.log(F.col("_p")))).alias("entropy"),
        F.min_by("shape", F.struct(-F.col("n"), F.col("shape"))).alias("mode"))
    total = c.select(F.sum("n")).scalar()
    cond = per.select(F.sum(F.col("n") / total * F.col("entropy"))).scalar()
    return per.select("state", "n", "n_shapes", "entropy", "mode", cond.alias("cond_entropy"))


def sighting_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    cells = sighting_grid_density(spark, data_dir).select(
        F.col("cell_lng").alias("cx"), F.col("cell_lat").alias("cy"), F.col("n_sightings").alias("n"))
    gi = spatial.getis_ord(cells, "n")
    return gi.select(F.col("cx").alias("cell_lng"), F.col("cy").alias("cell_lat"), F.col("n").alias("n_sightings"), "gi")


def monthly_sightings_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    s = sightings(spark, data_dir).select(parse_report_date(F.col("sighted_at")).alias("t")).filter(F.col("t").isNotNull())
    counts = s.groupBy(F.trunc(F.to_date("t"), "month").alias("month")).agg(F.count(F.lit(1)).alias("n"))
    b = counts.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    months = b.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    series = months.join(counts, "month", "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint"))
    # one row per calendar month in the span: bounded by the calendar, not by the data volume
    w = Window.orderBy("month").rowsBetween(-11, 0)
    return series.select("month", "n", F.avg("n").over(w).alias("avg_12"))


def sightings_stratified_sample(spark: SparkSession, data_dir: str, per_stratum: int = 100) -> DataFrame:
    s = sightings(spark, data_dir).filter(F.col("state").isNotNull())
    rates = s.groupBy("state").agg(F.least(F.lit(1.0), F.lit(float(per_stratum)) / F.count(F.lit(1))).alias("rate"))
    key = F.concat_ws("|", F.col("location_str"), F.coalesce("sighted_at", F.lit("")), F.col("description"))
    j = s.join(rates, "state").withColumn("u", uniform(key))
    return j.filter(F.col("u") < F.col("rate")).select("state", "location_str", "sighted_at", "shape", "rate", "u")


# --------------------------------------------------------------------------- parks and games

END_OF_OPEN_PERIOD = "2026-12-31"


def park_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active periods of parks; those with a date that does not parse, or that end before they begin, are left out."""
    beg, end = (F.try_to_date(c, "yyyy-MM-dd") for c in (F.col("beg_date"), F.coalesce("end_date", F.lit(END_OF_OPEN_PERIOD))))
    return (_parks(spark, data_dir).select("park_id", "city", "state_id", "country_id", beg.alias("beg"), end.alias("end"))
            .filter("beg <= end"))


def city_park_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    tagged = spatial.coalesce_intervals(park_periods(spark, data_dir), ["city", "state_id"], "beg", "end",
                                        touch=F.expr("INTERVAL 1 DAY"))
    return tagged.groupBy("city", "state_id", F.col("span_beg").alias("beg")).agg(
        F.max("end").alias("end"), F.count(F.lit(1)).alias("n_parks"))


def active_parks_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    p = park_periods(spark, data_dir)
    years = p.select("park_id", "country_id", F.explode(F.sequence(F.year("beg"), F.year("end"))).alias("year"))
    return years.groupBy("year", "country_id").agg(F.count_distinct("park_id").alias("n_parks"))


def team_games(spark: SparkSession, data_dir: str) -> DataFrame:
    g = read_table(spark, data_dir, "games", "game_id", "year_id", "park_id", "home_team_id", "away_team_id")
    return symmetrize(g, [{"team_id": "home_team_id", "year_id": "year_id", "game_id": "game_id", "park_id": "park_id"},
                          {"team_id": "away_team_id", "year_id": "year_id", "game_id": "game_id", "park_id": "park_id"}])


def team_travel_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    tg = team_games(spark, data_dir)
    parks = _parks(spark, data_dir).select("park_id", "lng", "lat")
    w = Window.partitionBy("team_id", "year_id").orderBy(F.substring("game_id", 4, 8), "game_id")
    legs = (tg.join(parks, "park_id", "left")
            .withColumn("_plng", F.lag("lng").over(w)).withColumn("_plat", F.lag("lat").over(w))
            .withColumn("_has_prev", F.lag("game_id").over(w).isNotNull()))
    d = geo.haversine_m(F.col("_plng"), F.col("_plat"), F.col("lng"), F.col("lat"))
    measured = F.col("_has_prev") & F.col("lng").isNotNull() & F.col("lat").isNotNull() & F.col("_plng").isNotNull() \
        & F.col("_plat").isNotNull()
    return legs.groupBy("team_id", "year_id").agg(
        F.count(F.lit(1)).alias("n_games"), F.count_if(measured).alias("n_legs"),
        (F.coalesce(F.sum(F.when(measured, d)), F.lit(0.0)) / 1000.0).alias("total_km"))


def team_season_enclosing_tile(spark: SparkSession, data_dir: str, zoom: int = 16) -> DataFrame:
    tg = team_games(spark, data_dir).select("team_id", "year_id", "park_id").distinct()
    parks = _parks(spark, data_dir).filter(F.col("lng").isNotNull() & F.col("lat").isNotNull())
    tx, ty = geo.tile_xy(F.col("lng"), F.col("lat"), zoom)
    pk = parks.select("park_id", geo.packed_quadkey(tx, ty, zoom).alias("packed"), geo.quadkey(tx, ty, zoom).alias("qk"))
    per = tg.join(pk, "park_id").groupBy("team_id", "year_id").agg(
        F.count_distinct("park_id").alias("n_parks"), F.min("packed").alias("lo"), F.max("packed").alias("hi"),
        F.min("qk").alias("qk"))
    x = F.col("lo").bitwiseXOR(F.col("hi"))
    bits = F.when(x == 0, F.lit(0)).otherwise(F.floor(F.log2(x.cast("double"))).cast("int") + 1)
    common = (F.lit(zoom) - F.ceil(bits / 2)).cast("int")
    return per.select("team_id", "year_id", "n_parks", common.alias("zoom"), "qk").select(
        "team_id", "year_id", "n_parks", F.expr("substr(qk, 1, zoom)").alias("quadkey"), "zoom")


def park_spanning_tree(spark: SparkSession, data_dir: str, start_radius_m: float = 250_000.0) -> DataFrame:
    """Minimum spanning tree of located parks by great-circle distance (Boruvka rounds).

    Candidate edges are the pairs within a radius that grows until they connect every park: once
    the candidate graph is connected, every edge of the unique minimum spanning tree is in it, so
    no all-pairs product is ever formed.
    """
    parks = _located_parks(spark, data_dir)
    nodes = parks.select(F.col("park_id").alias("node"))
    radius = start_radius_m
    while True:
        cand = spatial.distance_join(parks.select("park_id", F.col("s_lng").alias("lng"), F.col("s_lat").alias("lat")),
                                     parks.select(F.col("park_id").alias("other"), "s_lng", "s_lat"), radius)
        cand = cand.filter(F.col("park_id") < F.col("other")).select(
            F.col("park_id").alias("a"), F.col("other").alias("b"), "distance_m").checkpoint()
        comps = graph.connected_components(nodes, cand, "node")
        if comps.select("component").distinct().count() <= 1 or radius > 2.1e7:
            break
        radius *= 2
    # Boruvka: each component takes its lightest outgoing edge; order by (distance, a, b)
    label = nodes.select("node", F.col("node").alias("component"))
    tree = None
    for _ in range(64):
        la = label.select(F.col("node").alias("a"), F.col("component").alias("ca"))
        lb = label.select(F.col("node").alias("b"), F.col("component").alias("cb"))
        e = cand.join(la, "a").join(lb, "b").filter(F.col("ca") != F.col("cb"))
        if e.isEmpty():
            break
        sides = e.select(F.col("ca").alias("c"), "a", "b", "distance_m").unionByName(
            e.select(F.col("cb").alias("c"), "a", "b", "distance_m"))
        chosen = (sides.groupBy("c").agg(F.min(F.struct("distance_m", "a", "b")).alias("_e"))
                  .select("_e.a", "_e.b", "_e.distance_m").distinct()).checkpoint()
        tree = chosen if tree is None else tree.unionByName(chosen).distinct().checkpoint()
        label = graph.connected_components(nodes, tree, "node").checkpoint()
    if tree is None:
        return spark.createDataFrame([], "park_a string, park_b string, distance_m double")
    return tree.select(F.col("a").alias("park_a"), F.col("b").alias("park_b"), "distance_m")


# --------------------------------------------------------------------------- hulls, smoothing, overlaps

def _hull(points):
    """Convex hull vertices (counter-clockwise, monotone chain) of (x, y) pairs."""
    pts = sorted(set(points))
    if len(pts) <= 2:
        return pts

    def cross(o, a, b):
        return (a[0] - o[0]) * (b[1] - o[1]) - (a[1] - o[1]) * (b[0] - o[0])

    lower, upper = [], []
    for p in pts:
        while len(lower) >= 2 and cross(lower[-2], lower[-1], p) <= 0:
            lower.pop()
        lower.append(p)
    for p in reversed(pts):
        while len(upper) >= 2 and cross(upper[-2], upper[-1], p) <= 0:
            upper.pop()
        upper.append(p)
    return lower[:-1] + upper[:-1]


def group_hulls(points: DataFrame, key: str, x: str, y: str, salts: int = 16) -> DataFrame:
    """Convex hull per group: each (group, salt) sub-group keeps only its own hull vertices, and the
    hull of those vertices is the group's hull, so a large group never reaches one task whole."""
    import pandas as pd

    schema = f"{key} string, {x} double, {y} double"

    def hull_points(pdf: pd.DataFrame) -> pd.DataFrame:
        h = _hull(list(zip(pdf[x].tolist(), pdf[y].tolist())))
        return pd.DataFrame({key: [pdf[key].iloc[0]] * len(h), x: [p[0] for p in h], y: [p[1] for p in h]})

    salted = points.select(F.col(key).cast("string").alias(key), F.col(x).cast("double").alias(x),
                           F.col(y).cast("double").alias(y)).withColumn(
        "_salt", F.pmod(F.xxhash64(x, y), F.lit(salts)))
    partial = salted.groupBy(key, "_salt").applyInPandas(lambda pdf: hull_points(pdf.drop(columns="_salt")), schema)
    return partial.groupBy(key).applyInPandas(hull_points, schema)


def sighting_state_hulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convex hull of located sightings per state, with vertex count and planar area in square degrees."""
    s = located(spark, data_dir).filter(F.col("state").isNotNull())
    counts = s.groupBy("state").agg(F.count(F.lit(1)).alias("n_sightings"))
    verts = group_hulls(s, "state", "lng", "lat")
    ordered = verts.groupBy("state").agg(F.collect_list(F.struct("lng", "lat")).alias("_v"))
    cx = F.aggregate(F.col("_v"), F.lit(0.0), lambda a, p: a + p["lng"]) / F.size("_v")
    cy = F.aggregate(F.col("_v"), F.lit(0.0), lambda a, p: a + p["lat"]) / F.size("_v")
    by_angle = F.array_sort(F.transform("_v", lambda p: F.struct(
        F.atan2(p["lat"] - F.col("_cy"), p["lng"] - F.col("_cx")).alias("a"), p["lng"].alias("lng"), p["lat"].alias("lat"))))
    hull = (ordered.withColumn("_cx", cx).withColumn("_cy", cy).withColumn("hull", by_angle)
            .withColumn("hull", F.transform("hull", lambda p: F.struct(p["lng"].alias("lng"), p["lat"].alias("lat")))))
    n = F.size("hull")
    shoelace = F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0.0), lambda a, i: a + (
        F.element_at("hull", i + 1)["lng"] * F.element_at("hull", F.pmod(i + 1, n) + 1)["lat"]
        - F.element_at("hull", F.pmod(i + 1, n) + 1)["lng"] * F.element_at("hull", i + 1)["lat"]))
    return (hull.join(counts, "state").select("state", "n_sightings", n.cast("bigint").alias("n_vertices"),
                                             (F.abs(shoelace) / 2).alias("area_deg2"), "hull"))


# kernel weights of a cell and its eight neighbours (centre 4, edges 2, corners 1), normalised to 1
SMOOTHING_KERNEL = {(0, 0): 4, (-1, 0): 2, (1, 0): 2, (0, -1): 2, (0, 1): 2, (-1, -1): 1, (-1, 1): 1, (1, -1): 1,
                    (1, 1): 1}


def smooth_sighting_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-degree counts spread over each cell's 3x3 block by the kernel, beside the cell's own count; the total is conserved."""
    cells = sighting_grid_density(spark, data_dir)
    total_w = float(sum(SMOOTHING_KERNEL.values()))
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(w / total_w).alias("w"))
                        for (dx, dy), w in SMOOTHING_KERNEL.items()])
    spread = cells.select("cell_lng", "cell_lat", "n_sightings", F.explode(offsets).alias("o"))
    own = F.when((F.col("o.dx") == 0) & (F.col("o.dy") == 0), F.col("n_sightings")).otherwise(0)
    return (spread.groupBy((F.col("cell_lng") + F.col("o.dx")).alias("cell_lng"),
                           (F.col("cell_lat") + F.col("o.dy")).alias("cell_lat"))
            .agg(F.sum(own).alias("n_sightings"), F.sum(F.col("n_sightings") * F.col("o.w")).alias("smoothed")))


def sighting_grid_smoothed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smoothed counts alone."""
    return smooth_sighting_grid(spark, data_dir).drop("n_sightings")


def overlapping_park_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of parks of one city whose active periods overlap, by an interval join bucketed on the
    year: both sides are exploded to the years they cover, and a pair is kept only in the bucket of
    its later start, so each overlapping pair is found once without comparing every pair of the city."""
    p = park_periods(spark, data_dir)
    yr = p.select("park_id", "city", "state_id", "beg", "end", F.explode(F.sequence(F.year("beg"), F.year("end"))).alias("y"))
    a = yr.select(*[F.col(c).alias(f"a_{c}") for c in ("park_id", "city", "state_id", "beg", "end", "y")])
    b = yr.select(*[F.col(c).alias(f"b_{c}") for c in ("park_id", "city", "state_id", "beg", "end", "y")])
    j = a.join(b, (F.col("a_city") == F.col("b_city")) & F.col("a_state_id").eqNullSafe(F.col("b_state_id"))
               & (F.col("a_y") == F.col("b_y")) & (F.col("a_park_id") < F.col("b_park_id")))
    later = F.greatest("a_beg", "b_beg")
    j = j.filter((F.col("a_beg") <= F.col("b_end")) & (F.col("b_beg") <= F.col("a_end")) & (F.year(later) == F.col("a_y")))
    return j.select(F.col("a_city").alias("city"), F.col("a_state_id").alias("state_id"),
                    F.col("a_park_id").alias("park_a"), F.col("b_park_id").alias("park_b"),
                    later.alias("overlap_beg"), F.least("a_end", "b_end").alias("overlap_end")).withColumn(
        "overlap_days", (F.datediff("overlap_end", "overlap_beg") + 1).cast("bigint"))


def interval_overlap_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of parks of one city that were active at the same time, with the first and last shared day."""
    return overlapping_park_periods(spark, data_dir).select(
        "park_a", "park_b", "city", "state_id", "overlap_beg", "overlap_end", F.col("overlap_days").cast("int").alias("n_days"))


def convex_hull_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convex hull of each state's located sightings, its corners counter-clockwise from the westernmost."""
    hulls = sighting_state_hulls(spark, data_dir).withColumn("_first", F.expr("array_position(hull, array_min(hull))").cast("int"))
    turned = F.expr("concat(slice(hull, _first, size(hull)), slice(hull, 1, _first - 1))")
    return hulls.select("state", "n_sightings", F.col("n_vertices").cast("int").alias("n_corners"), F.col("area_deg2").alias("area"), turned.alias("hull"))


def team_route_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's journey through a season leg by leg: length, midpoint and distance travelled so far."""
    parks = _parks(spark, data_dir).select("park_id", "lng", "lat")
    games = Window.partitionBy("team_id", "year_id").orderBy(F.substring("game_id", 4, 8), "game_id")
    here = F.struct("game_id", "lng", "lat")
    legs = (team_games(spark, data_dir).join(parks, "park_id", "left").withColumn("_from", F.lag(here).over(games))
            .filter("lng is not null and lat is not null and _from.lng is not null and _from.lat is not null"))
    lat1, lat2 = F.radians("_from.lat"), F.radians("lat")
    turn = F.radians(F.col("lng") - F.col("_from.lng"))
    x, y = F.cos(lat1) + F.cos(lat2) * F.cos(turn), F.cos(lat2) * F.sin(turn)
    measured = legs.withColumns({
        "distance_m": geo.haversine_m(F.col("_from.lng"), F.col("_from.lat"), F.col("lng"), F.col("lat")),
        "mid_lng": F.pmod(F.col("_from.lng") + F.degrees(F.atan2(y, x)) + 180, F.lit(360.0)) - 180,
        "mid_lat": F.degrees(F.atan2(F.sin(lat1) + F.sin(lat2), F.sqrt(x * x + y * y)))})
    return measured.select(
        "team_id", "year_id", F.row_number().over(games).alias("leg_no"), F.col("_from.game_id").alias("from_game_id"),
        F.col("game_id").alias("into_game_id"), "distance_m", "mid_lng", "mid_lat",
        F.sum("distance_m").over(games.rowsBetween(Window.unboundedPreceding, 0)).alias("offset_m"))


def area_edges(areas: DataFrame) -> DataFrame:
    """``areas`` with ``edges``, the straight edges (x1, y1, x2, y2) of all their usable rings, and ``n_rings``, how many these are.

    A ring may repeat its first corner at the end; one with fewer than three corners or a null in it is left out.
    """
    opened = F.expr("""transform(filter(rings, r -> r is not null and not exists(r, c -> c.lng is null or c.lat is null)),
        r -> if(size(r) > 1 and r[0] = r[size(r) - 1], slice(r, 1, size(r) - 1), r))""")
    edges = F.expr("""flatten(transform(filter(_rings, r -> size(r) >= 3), r -> transform(r, (c, i) -> struct(
        c.lng as x1, c.lat as y1, r[(i + 1) % size(r)].lng as x2, r[(i + 1) % size(r)].lat as y2))))""")
    n_rings = F.coalesce(F.expr("size(filter(_rings, r -> size(r) >= 3))"), F.lit(0))
    return areas.withColumn("_rings", opened).withColumn("edges", edges).withColumn("n_rings", F.greatest(n_rings, F.lit(0))).drop("_rings")


def points_in_areas(points: DataFrame, areas: DataFrame) -> DataFrame:
    """Join points (lng, lat) to the areas (area_id, edges) that hold them, borders included.

    Both sides meet in one-degree cells, so a point is only tested against areas whose frame reaches its cell.
    """
    frame = {"_w": "array_min(transform(edges, e -> e.x1))", "_e": "array_max(transform(edges, e -> e.x1))",
             "_s": "array_min(transform(edges, e -> e.y1))", "_n": "array_max(transform(edges, e -> e.y1))"}
    cells = (areas.filter(F.size("edges") > 0).withColumns({k: F.floor(F.expr(v)) for k, v in frame.items()})
             .withColumn("_x", F.explode(F.sequence("_w", "_e"))).withColumn("_y", F.explode(F.sequence("_s", "_n")))
             .select("area_id", "edges", "_x", "_y"))
    met = points.withColumn("_x", F.floor("lng")).withColumn("_y", F.floor("lat")).join(cells, ["_x", "_y"])
    side = "((e.x2 - e.x1) * (lat - e.y1) - (lng - e.x1) * (e.y2 - e.y1))"
    border = F.expr(f"""exists(edges, e -> {side} = 0 and lng between least(e.x1, e.x2) and greatest(e.x1, e.x2)
        and lat between least(e.y1, e.y2) and greatest(e.y1, e.y2))""")
    crossed = F.expr(f"size(filter(edges, e -> (e.y1 > lat) != (e.y2 > lat) and {side} * sign(e.y2 - e.y1) > 0))")
    return met.filter(border | (crossed % 2 == 1)).select("area_id", *points.columns)


def sighting_region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of sightings inside each map area; holes are outside, borders inside."""
    areas = area_edges(read_table(spark, data_dir, "map_areas"))
    places = (read_table(spark, data_dir, "sightings", "lng", "lat").filter("lng is not null and lat is not null and not isnan(lng) and not isnan(lat)")
              .select(F.col("lng").cast("double").alias("lng"), F.col("lat").cast("double").alias("lat"))
              .groupBy("lng", "lat").agg(F.count(F.lit(1)).alias("n")))
    inside = points_in_areas(places, areas).groupBy("area_id").agg(F.sum("n").alias("n"))
    return areas.join(inside, "area_id", "left").select("area_id", "area_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_sightings"))
