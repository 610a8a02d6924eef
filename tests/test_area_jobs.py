"""Measures, pairs, dots and features of map areas against plain Python and outlines known by hand."""

import json
import math

import numpy as np
import pytest

from tessera.operators.areas import relate_surfaces


def square(x, y, size):
    corners = [(x, y), (x + size, y), (x + size, y + size), (x, y + size)]
    return np.array([(*a, *b) for a, b in zip(corners, [*corners[1:], corners[0]])], dtype=float)


def test_relations_known_by_hand():
    whole = square(0, 0, 4)
    ring = np.vstack([whole, square(1, 1, 2)])
    assert relate_surfaces(whole, whole[::-1][:, [2, 3, 0, 1]]) == ("equal", 16)
    assert relate_surfaces(whole, square(0, 0, 2)) == ("contains", 4) and relate_surfaces(square(1, 1, 1), whole) == ("within", 1)
    assert relate_surfaces(whole, square(2, 2, 4)) == ("overlaps", 4)
    assert relate_surfaces(whole, square(4, 4, 1)) == relate_surfaces(ring, square(1, 1, 2)) == relate_surfaces(whole, square(4, 1, 1)) == ("touches", 0)
    assert relate_surfaces(ring, square(1.5, 1.5, 1))[0] is None and relate_surfaces(whole, square(5, 0, 1))[0] is None
    assert relate_surfaces(ring, square(1, 1, 3)) == ("overlaps", 5) and relate_surfaces(ring, whole) == ("within", 12)
    flat = np.array([(0, 0, 1, 1), (1, 1, 0, 0)], dtype=float)
    assert relate_surfaces(whole, flat)[0] is None


def rings_of(row):
    """Usable rings as lists of corners, the first not repeated."""
    found = []
    for ring in row.rings or ():
        corners = [tuple(c) for c in ring or () if c is not None]
        if ring is None or len(corners) < len(ring) or any(v is None for c in corners for v in c):
            continue
        corners = corners[:-1] if len(corners) > 1 and corners[0] == corners[-1] else corners
        found += [corners] if len(corners) >= 3 else []
    return found


def moments(ring):
    turns = [(a, b, a[0] * b[1] - b[0] * a[1]) for a, b in zip(ring, [*ring[1:], ring[0]])]
    area = sum(t for *_, t in turns) / 2
    return abs(area), *(math.copysign(1, area) * sum((a[i] + b[i]) * t for a, b, t in turns) / 6 for i in (0, 1))


@pytest.fixture(scope="module")
def given(spark, root):
    return {r.area_id: r for r in spark.read.parquet(f"{root}/odd/map_areas.parquet").collect()}


def inside(row, lng, lat):
    return sum((a[1] > lat) != (b[1] > lat) and lng < a[0] + (lat - a[1]) / (b[1] - a[1]) * (b[0] - a[0])
               for ring in rings_of(row) for a, b in zip(ring, [*ring[1:], ring[0]])) % 2 == 1
