"""Figures for pairs of members and strongest links against plain Python, without one row per pair and group."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from tessera.operators import eventlog, pairs


@pytest.fixture
def no_pair_rows(monkeypatch):
    """Fails a job that makes one row for every pair and group."""
    def refuse(*args, **kwargs):
        raise AssertionError("one row per pair and group")
    monkeypatch.setattr(eventlog, "co_member_pairs", refuse)


def groups_of(seed, n_groups=30, n_members=25):
    rng = random.Random(seed)
    return {f"g{g}": {f"m{m}é" for m in rng.sample(range(n_members), rng.randint(0, 12))} for g in range(n_groups)}


@pytest.mark.parametrize("limit", [20, 2_000_000])
def test_shared_groups_equal_plain_counts(spark, no_pair_rows, limit):
    groups = groups_of(1)
    rows = [(g, m, int(g[1:])) for g, ms in groups.items() for m in ms] + [(None, "m1é", 1), ("g1", None, 1)]
    expected = {}
    for g, ms in groups.items():
        for pair in itertools.combinations(sorted(ms), 2):
            expected.setdefault(pair, []).append(int(g[1:]))
    got = pairs.shared_groups(spark.createDataFrame(rows, "g string, m string, v int"), "g", "m", "v", pairs_per_task=limit).collect()
    assert sorted(map(tuple, got)) == sorted((*p, len(v), min(v), max(v)) for p, v in expected.items())


@pytest.mark.parametrize("limits", [(40, 50), (500_000, 2_000_000)])
def test_strongest_links_equal_plain_sums(spark, limits):
    groups = groups_of(2)
    weights = Counter(p for ms in groups.values() for p in itertools.permutations(ms, 2))
    rows = spark.createDataFrame([(g, m) for g, ms in groups.items() for m in ms], "g string, m string")
    links = spark.createDataFrame([(*p, n) for p, n in weights.items()], "source string, target string, weight long")
    expected = []
    for g, ms in groups.items():
        scores = Counter()
        for (a, b), n in weights.items():
            if a in ms and b not in ms:
                scores[b] += n
        best = sorted(scores.items(), key=lambda s: (-s[1], s[0]))[:5]
        expected += [(g, i, m, n) for i, (m, n) in enumerate(best, 1)]
    assert sorted(map(tuple, pairs.strongest_links(rows, links, "g", "m", 5, *limits).collect())) == sorted(expected)


@pytest.mark.parametrize("cells", [100, 4_000_000])
def test_correlated_series_equal_numpy(spark, no_pair_rows, cells):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 50, (4, 30))
    series = np.concatenate([base, base * 2 + rng.integers(0, 12, (4, 30)), rng.integers(0, 50, (4, 30)), np.full((1, 30), 7)])
    rows = [(f"s{i:02}", t, int(x)) for i, s in enumerate(series) for t, x in enumerate(s) if x]
    got = pairs.correlated_series(spark.createDataFrame(rows, "s string, at int, x long"), "s", "at", "x", 30, 0.9, cells).collect()
    expected = {(f"s{i:02}", f"s{j:02}"): c for i, j in itertools.combinations(range(12), 2) if (c := np.corrcoef(series[i], series[j])[0, 1]) >= 0.9}
    assert len(expected) >= 4 and {(r[0], r[1]): r[2] for r in got} == pytest.approx(expected)
