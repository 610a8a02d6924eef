"""Edges of map tiles and lists of roster changes against plain Python."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from tessera.plans import baseball, geography


def test_density_times_surface_is_the_count(spark, root):
    rows = geography.sighting_tile_extents(spark, f"{root}/odd").collect()
    located = geography.located(spark, f"{root}/odd").count()
    assert sum(r.n_sightings for r in rows if r.zoom == 10) == located > 0
    for r in rows:
        strip = 2 * math.pi * 6371**2 * (math.sin(math.radians(r.north)) - math.sin(math.radians(r.south)))
        assert r.per_km2 * strip * (r.east - r.west) / 360 == pytest.approx(r.n_sightings)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_roster_changes_equal_sets_of_players(spark, root, folder):
    players = defaultdict(set)
    for r in spark.read.parquet(f"{root}/{folder}/batting.parquet").collect():
        players[r.team_id, r.year_id].add(r.player_id)
    want = {}
    for (team, year), old in players.items():
        new = players.get((team, year + 1))
        if new:
            want[team, year] = (sorted(old & new), sorted(old - new), sorted(new - old), len(old & new) / len(old | new))
    got = {(r.team_id, r.year_id): (r.stayed, r.left, r.arrived, r.likeness) for r in baseball.roster_changes(spark, f"{root}/{folder}").collect()}
    assert want and got == want
