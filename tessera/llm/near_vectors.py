"""Near-duplicate vectors through a pivot-permutation index.

A vector is described by the reference points (pivots) nearest to it, in order.  Close vectors have
nearly the same nearest pivots, so inverted lists of vectors by pivot bring them together; pairs that
share enough pivots are then verified by their exact cosine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.graph import connected_components
from tessera.sources.tables import stored

NEAREST = 8
SHARED = 3
BLOCK = 1024


def choose_pivots(vectors: DataFrame, count: int) -> np.ndarray:
    """At most ``count`` unit vectors of a reproducible sample that lie apart from each other.

    Vectors with a cosine of 0.7 or more to a chosen one are passed over: among many near copies
    the order of nearest pivots would otherwise be chance.
    """
    drawn = vectors.select("vector").orderBy(F.xxhash64("vector")).limit(4 * count).collect()
    width = max((len(r.vector) for r in drawn), default=1)
    chosen = np.zeros((0, width))
    for row in drawn:
        v = np.zeros(width)
        v[:len(row.vector)] = row.vector
        v /= np.linalg.norm(v)
        if len(chosen) < count and not (chosen @ v >= 0.7).any():
            chosen = np.vstack([chosen, v])
    return chosen


def _described(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``vectors`` with ``nearest``: the numbers of the nearest pivots, nearest first."""
    def nearest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            x = np.zeros((len(batch), pivots.shape[1]))
            for i, v in enumerate(batch):
                v = v.values.to_numpy()[:pivots.shape[1]]
                x[i, :len(v)] = v
            order = np.argsort(-(x @ pivots.T), axis=1, kind="stable")[:, :NEAREST]
            yield pa.array(list(order.astype(np.int32)), pa.list_(pa.int32()))

    return vectors.withColumn("nearest", F.arrow_udf(nearest, "array<int>")("vector"))


def _smallest_reachable(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every row and column of a link matrix, the smallest number that links within it reach."""
    none = np.iinfo(np.int64).max
    while True:
        new_rows = np.minimum(rows, np.where(linked, columns[None, :], none).min(axis=1, initial=none))
        new_columns = np.minimum(columns, np.where(linked, new_rows[:, None], none).min(axis=0, initial=none))
        if (new_rows == rows).all() and (new_columns == columns).all():
            return rows, columns
        rows, columns = new_rows, new_columns


def _linked_block(threshold: float, shared: int):
    """Links between two blocks of one pivot's list, as counts and the smallest vector each one reaches."""
    def links(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        _, pivot, low, high = key
        a, b = rows[rows.block == low], rows[rows.block == high]
        if a.empty or b.empty:
            return pd.DataFrame({"node": [], "links": [], "reached": []}).astype("int64")
        own, other = np.array(a.nearest.tolist()), np.array(b.nearest.tolist())
        names, places = np.unique(np.r_[own.ravel(), other.ravel()], return_inverse=True)
        marks = np.zeros((len(a) + len(b), len(names)), dtype=np.float32)
        np.put_along_axis(marks, places.reshape(-1, own.shape[1]), 1, axis=1)
        before = names < pivot
        left, right = marks[:len(a)], marks[len(a):]
        # a pair is looked at in the list of its smallest common pivot only
        found = (left @ right.T >= shared) & (left[:, before] @ right[:, before].T == 0)
        x, y = np.array(a.vector.tolist(), dtype=np.float64), np.array(b.vector.tolist(), dtype=np.float64)
        cosine = (x @ y.T) / np.sqrt((x * x).sum(axis=1))[:, None] / np.sqrt((y * y).sum(axis=1))[None, :]
        found &= cosine >= threshold
        i, j = a.node.to_numpy(), b.node.to_numpy()
        found &= i[:, None] != j[None, :]
        reached_i, reached_j = _smallest_reachable(found, i, j)
        out = [(i, found @ b.copies.to_numpy(), reached_i)]
        if low != high:
            out.append((j, found.T @ a.copies.to_numpy(), reached_j))
        node, count, reached = (np.concatenate(x) for x in zip(*out))
        return pd.DataFrame({"node": node, "links": count, "reached": reached})[count > 0]

    return links


def link_near_vectors(table: DataFrame, threshold: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding",
                      label_col: str = "label", pivots: int | None = None) -> DataFrame:
    """Link vectors of one label whose cosine, in double precision, is at least ``threshold``.

    Returns per row: the id, ``n_links`` (other rows linked to it directly), ``component_id`` (smallest
    id it reaches through links, its own included) and ``kept`` (whether that is its own).  Vectors that
    are null, empty, zero or hold null or non-finite numbers, and rows without a label or id, link
    with nothing.  Vectors of different lengths do not link.  Equal vectors count as one until the end.

    ``pivots`` defaults to the square root of the number of rows, 128 at least, so the inverted lists
    grow more slowly than the table.  Lists are cut into blocks and each pair of blocks is one small
    group, whatever share of the vectors a pivot draws.
    """
    spark = table.sparkSession
    vector = F.transform(F.col(vector_col), lambda x: x.cast("double") + F.lit(0.0))
    fine = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf))
    usable = (F.col("label").isNotNull() & F.col("id").isNotNull() & F.coalesce(F.forall("vector", fine), F.lit(False))
              & F.coalesce(F.exists("vector", lambda x: x != 0), F.lit(False)))
    rows = table.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), vector.alias("vector"))
    keyed = rows.withColumn("usable", usable).withColumns({
        "k1": F.when(F.col("usable"), F.xxhash64("label", "vector")), "k2": F.when(F.col("usable"), F.xxhash64("vector", F.lit(1), "label"))})
    copies = keyed.filter("usable").groupBy("k1", "k2").agg(
        F.first("label").alias("label"), F.first("vector").alias("vector"), F.min("id").alias("smallest"), F.count(F.lit(1)).alias("copies"))
    vectors = stored(copies.withColumn("node", F.col("k1")).withColumn("label", F.struct("label", F.size("vector").alias("width"))), spark, "vectors")
    total = vectors.count()
    points = choose_pivots(vectors, pivots or max(128, math.isqrt(total)))
    shared, posted = min(SHARED, len(points)), min(NEAREST, len(points)) - min(SHARED, len(points)) + 1
    # Sorted by number, two lists with ``shared`` pivots in common have the first of them among the first ``posted``.
    postings = (_described(vectors, points).withColumn("pivot", F.explode(F.slice(F.sort_array("nearest"), 1, max(1, posted)))))
    postings = stored(postings.select("label", "pivot", "node", "copies", "vector", "nearest"), spark, "postings")
    sizes = postings.groupBy("label", "pivot").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    blocks = postings.join(sizes, ["label", "pivot"]).withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    pairs = (blocks.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}))
    links = stored(pairs.select("label", "pivot", "low", "high", "node", "copies", "vector", "nearest", "block")
                   .groupBy("label", "pivot", "low", "high").applyInPandas(_linked_block(threshold, shared), "node long, links long, reached long"),
                   spark, "vector-links")
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(vectors.select("node"), links.select(F.col("node").alias("a"), F.col("reached").alias("b")))
    reached = vectors.select("k1", "k2", "node", "copies", "smallest").join(groups, "node")
    smallest = reached.groupBy("component").agg(F.min("smallest").alias("component_id"))
    named = reached.drop("smallest").join(smallest, "component").join(counts, "node", "left")
    return (keyed.select("id", "k1", "k2").join(named, ["k1", "k2"], "left")
            .select(F.col("id").alias(id_col), F.coalesce(F.coalesce("links", F.lit(0)) + F.col("copies") - 1, F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(False))))
