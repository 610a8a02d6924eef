"""Neighbours found through cells against all pairs."""

import numpy as np
import pytest

from tessera.operators.neighbours import nearest_neighbours


def share_of_hits(rows, vectors, k=10):
    """Checks number, difference and similarity of all neighbours; returns the share that is among the true ones."""
    ids = np.array(sorted(vectors))
    x = np.array([vectors[i] for i in ids], dtype=float)
    x /= np.linalg.norm(x, axis=1)[:, None]
    likeness = x @ x.T
    np.fill_diagonal(likeness, -2)
    k = min(k, len(ids) - 1)
    least = dict(zip(ids, np.partition(likeness, -k, axis=1)[:, -k]))
    at = {i: n for n, i in enumerate(ids)}
    assert len({(r.vec_id, r.neighbor_id) for r in rows}) == len(rows) == k * len(ids)
    assert all(r.vec_id != r.neighbor_id and abs(r.similarity - likeness[at[r.vec_id], at[r.neighbor_id]]) < 1e-9 for r in rows)
    return np.mean([r.similarity >= least[r.vec_id] - 1e-6 for r in rows])


def test_groups_copies_and_odd_vectors(spark):
    rng = np.random.default_rng(3)
    x = np.vstack([rng.normal(size=(60, 16))[rng.integers(0, 60, 3000)] + 0.1 * rng.normal(size=(3000, 16)),
                   np.ones((40, 16)), np.repeat(rng.normal(size=(5, 16)), 4, axis=0)])
    vectors = {i: v.tolist() for i, v in enumerate(x)}
    odd = [(-1, None), (-2, []), (-3, [0.0] * 16), (-4, [None] * 16), (-5, [float("nan")] * 16), (None, [1.0] * 16)]
    short = {9000 + i: [1.0, float(i)] for i in range(4)}
    table = spark.createDataFrame([*vectors.items(), *odd, *short.items()], "vec_id long, embedding array<double>").repartition(4)
    rows = nearest_neighbours(table).collect()
    assert share_of_hits([r for r in rows if r.vec_id < 9000], vectors) >= 0.9
    assert share_of_hits([r for r in rows if r.vec_id >= 9000], short) == 1
