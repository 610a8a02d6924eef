"""Mined negatives against a plain loop over all pairs."""

import numpy as np
import pytest

from tessera.llm import hard_negatives

ROW = "vec_id long, label int, embedding array<double>"


def by_loop(rows, anchor_ids, positives=5, negatives=10):
    rows = {i: (label, [int(np.floor(256 * x)) for x in v]) for i, label, v in rows}
    found = []
    for a in anchor_ids:
        label, v = rows[a]
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in rows.items() if i != a)
        for top, p, _ in [s for s in scored if s[2] == label][:positives]:
            held = [s for s in scored if s[2] != label and 30 * -top <= 100 * -s[0] <= 90 * -top][:negatives]
            found += [(a, p, n, i, -top, -s) for n, (s, i, _) in enumerate(held, 1)]
    return sorted(found)


@pytest.mark.parametrize("spread", [1.0, 0.01])
def test_negatives_equal_a_loop_over_all_pairs(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 7)
    rng = np.random.default_rng(5)
    x = rng.normal(size=(8, 6))[rng.integers(0, 8, 400)] + 0.3 * rng.normal(size=(400, 6))
    x[::9] = np.round(x[::9])  # ties, and scores of 0
    rows = [(i, int(rng.integers(0, 4)), (spread * v).tolist()) for i, v in enumerate(x)] + [(500 + i, i % 4, [0.0] * 6) for i in range(12)]
    odd = [(None, 1, [1.0] * 6), (900, None, [1.0] * 6), (901, 1, None), (902, 1, [None] * 6), (903, 1, [float("inf")] * 6), (904, 1, [9.0] * 3), rows[3]]
    table = spark.createDataFrame(rows + odd, ROW).repartition(5)
    got = hard_negatives.mine_hard_negatives(table, table.filter("vec_id % 20 = 0 and vec_id < 900")).collect()
    expected = by_loop(rows, [i for i, *_ in rows if i % 20 == 0])
    assert len(expected) > 500 and sorted(tuple(r) for r in got) == expected


def test_no_anchors_no_rows(spark):
    none = spark.createDataFrame([], ROW)
    assert hard_negatives.mine_hard_negatives(none, none).count() == 0
