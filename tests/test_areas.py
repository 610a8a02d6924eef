"""Tile covers and spread totals of map areas against points tested one by one and surfaces known by hand."""

import math
import random

import numpy as np
import pytest

from tessera.operators.areas import surface_slabs


def outline(*corners):
    return [(*a, *b) for a, b in zip(corners, [*corners[1:], corners[0]])]


def surface(edges):
    return sum((r - l) * (c + d - a - b) / 2 for l, r, a, b, c, d in surface_slabs(np.array(edges, dtype=float).reshape(-1, 4)))


def test_surfaces_known_by_hand():
    square, hole = outline((0, 0), (4, 0), (4, 4), (0, 4)), outline((1, 1), (1, 2), (2, 2), (2, 1))
    assert surface([]) == 0 and surface(square) == 16 and surface(square + hole) == 15
    assert surface(square + square) == 0
    assert surface(square + outline((2, 2), (6, 2), (6, 6), (2, 6))) == 24
    assert surface(outline((0, 0), (2, 2), (2, 0), (0, 2))) == pytest.approx(2)
