"""Weather station jobs: readings checked against a neighbour, and temperature maps."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import geo
from tessera.operators.spatial import nearest_in_time
from tessera.plans.feeds import parse_station_lines
from tessera.sources.tables import read_table, stored

ZOOM = 5


def station_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines of the station files as typed readings."""
    lines = read_table(spark, data_dir, "station_lines", "file_name", "line_no", "line")
    return parse_station_lines(lines).filter("observed_at is not null").drop("line")


def station_readings_checked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading beside the one of the closest other station within an hour, which also fills its missing values."""
    readings = stored(station_readings(spark, data_dir).withColumn("_id", F.monotonically_increasing_id()), spark, "readings")
    whole = readings.filter("lat is not null and lng is not null and temp_c is not null and wind_ms is not null")
    witnesses = whole.select(F.col("lng").alias("s_lng"), F.col("lat").alias("s_lat"), F.col("observed_at").alias("s_at"), F.col("station_id").alias("witness_id"),
                             F.col("file_name").alias("s_file"), F.col("line_no").alias("s_line"),
                             F.col("temp_c").alias("witness_temp_c"), F.col("wind_ms").alias("witness_wind_ms"))
    found = nearest_in_time(readings.select("_id", "station_id", "lng", "lat", "observed_at"), witnesses, "_id", "observed_at", "s_at", 3600,
                            ["s_at", "witness_id", "s_file", "s_line"], F.col("station_id") != F.col("witness_id"))
    both = readings.join(found.select("_id", "event.*", "distance_m"), "_id", "left")
    percent = lambda own, other: F.when(F.col(other) != 0, 100 * (F.col(own) - F.col(other)) / F.abs(F.col(other)))
    return both.select(
        "file_name", "line_no", "station_id", "observed_at", F.coalesce("temp_c", "witness_temp_c").alias("temp_c"),
        F.coalesce("wind_ms", "witness_wind_ms").alias("wind_ms"), "witness_id", "distance_m", "witness_temp_c", "witness_wind_ms",
        percent("temp_c", "witness_temp_c").alias("temp_pct"), percent("wind_ms", "witness_wind_ms").alias("wind_pct"))


def nearest_values(sites: pd.DataFrame, zoom: int = ZOOM) -> pd.DataFrame:
    """Value of the closest site (lng, lat, value) for the middle of every map tile of a zoom; ties to the smaller lng, then lat."""
    sites, n = sites.sort_values(["lng", "lat"]), 1 << zoom
    y, x = (a.ravel() for a in np.mgrid[0:n, 0:n])
    lng, lat = np.radians((x + 0.5) / n * 360 - 180), np.arctan(np.sinh(math.pi * (1 - 2 * (y + 0.5) / n)))
    s_lng, s_lat, values = np.radians(sites["lng"].to_numpy()), np.radians(sites["lat"].to_numpy()), sites["value"].to_numpy()
    found = np.empty(n * n)
    for rows in np.array_split(np.arange(n * n), 16):
        a = (np.sin((lat[rows, None] - s_lat) / 2) ** 2
             + np.cos(lat[rows, None]) * np.cos(s_lat) * np.sin((lng[rows, None] - s_lng) / 2) ** 2)
        found[rows] = values[(a <= a.min(axis=1, keepdims=True) + 1e-14).argmax(axis=1)]
    return pd.DataFrame({"x": x, "y": y, "value": found})


def merge_similar_tiles(tiles: DataFrame, keys: list[str], zoom: int, tolerance: float) -> DataFrame:
    """Tiles (keys, quadkey, value) of one zoom, merged into the largest tiles whose values differ by at most ``tolerance``.

    A tile stays divided exactly if its values differ by more.  So every zoom is summed up from the finest tiles, and
    a tile is returned if it is whole and its parent is not.
    """
    levels = (tiles.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(zoom)))).groupBy(*keys, "zoom", F.expr("left(quadkey, zoom)").alias("quadkey"))
              .agg(F.avg("value").alias("mean"), F.min("value").alias("least"), F.max("value").alias("most")))
    whole = levels.filter((F.col("zoom") == zoom) | (F.col("most") - F.col("least") <= tolerance + 1e-9))
    parents = whole.select(*keys, (F.col("zoom") + 1).alias("zoom"), F.col("quadkey").alias("_parent"))
    return (whole.withColumn("_parent", F.expr("left(quadkey, zoom - 1)")).join(parents, [*keys, "zoom", "_parent"], "left_anti")
            .select(*keys, "zoom", "quadkey", "mean", "least", "most"))


def hourly_temperature_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map tiles with the temperature of the closest station of each hour, similar neighbours merged.

    An hour holds one row per station site, which bounds what one task compares.
    """
    readings = station_readings(spark, data_dir).filter("lat is not null and lng is not null and temp_c is not null")
    sites = readings.groupBy(F.date_trunc("hour", "observed_at").cast("timestamp_ntz").alias("hour"), "lng", "lat").agg(F.avg("temp_c").alias("value"))

    def of_hour(sites: pd.DataFrame) -> pd.DataFrame:
        return nearest_values(sites).assign(hour=sites["hour"].iloc[0])

    tiles = sites.groupBy("hour").applyInPandas(of_hour, "hour timestamp_ntz, x int, y int, value double")
    keyed = stored(tiles.select("hour", geo.quadkey(F.col("x"), F.col("y"), ZOOM).alias("quadkey"), "value"), spark, "temperature-tiles")
    return merge_similar_tiles(keyed, ["hour"], ZOOM, 2.0).toDF("hour", "zoom", "quadkey", "temp_c", "min_temp_c", "max_temp_c")
