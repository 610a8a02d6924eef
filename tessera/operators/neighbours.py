"""Nearest neighbours of every vector through cells around sampled vectors.

A sample that is bounded whatever the table's size supplies the centres.  Since they are drawn from the
data, dense regions get more of them and cells stay alike in size.  Each vector lies in the
cell of its nearest centre and looks for neighbours in the cells of its nearest few; how many cells
there are, and how many a search has to visit, is measured on the sample.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordering import top_k_per_group
from tessera.sources.tables import stored

SAMPLE, TESTS = 65_536, 256
PAIR = "vec_id long, neighbor_id long, similarity double"


def unit_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """(vec_id, unit) of the vectors that have a direction: not null, all elements present and finite, length above zero."""
    x = F.transform(vector, lambda e: e.cast("double"))
    scaled = F.transform("_x", lambda e: e / F.col("_m"))  # squares of very large or small elements would not fit
    length = F.sqrt(F.aggregate(scaled, F.lit(0.0), lambda total, e: total + e * e))
    finite = ~F.exists("_x", lambda e: e.isNull() | F.isnan(e) | (F.abs(e) == float("inf")))
    return (rows.select("vec_id", x.alias("_x")).filter(F.col("vec_id").isNotNull() & F.col("_x").isNotNull() & finite)
            .withColumn("_m", F.array_max(F.transform("_x", F.abs))).filter("_m > 0")
            .select("vec_id", F.transform(scaled, lambda e: e / length).alias("unit")))


def choose_cells(sample: np.ndarray, n: int, k: int, share: float) -> tuple[np.ndarray, int]:
    """Centres, and how many of the nearest cells hold ``share`` of the ``k`` nearest neighbours of vectors in the sample.

    Of several numbers of cells the one with the least work for each of ``n`` vectors is taken.  The
    sample is thinner than the table, so neighbours in the table lie closer and are found more often.
    """
    tests = sample[:TESTS]
    likeness = tests @ sample.T
    likeness[np.arange(len(tests)), np.arange(len(tests))] = -2
    near = np.argsort(-likeness, axis=1)[:, :k]
    best = (float(n), sample[:1], 1)
    cells = 4
    while cells * 16 <= len(sample) and cells * cells <= 16 * n:
        centres = sample[-cells:]
        order = np.argsort(np.argsort(-(tests @ centres.T), axis=1), axis=1)
        home = (sample[near.ravel()] @ centres.T).argmax(axis=1).reshape(near.shape)
        visits = int(np.quantile(np.take_along_axis(order, home, axis=1), share, method="higher")) + 1
        work = cells + visits * (n / cells + 1000)  # each visit also sends on its own best k
        best = min(best, (work, centres, visits), key=lambda b: b[0])
        cells *= 2
    return best[1], best[2]


def _search(queries: DataFrame, members: DataFrame, centres: np.ndarray, visits: int, k: int) -> DataFrame:
    """The ``k`` members most like each query, other than itself, in the ``visits`` cells nearest to it."""
    def nearest(visits: int) -> Column:
        @F.arrow_udf("array<int>")
        def of(units: pa.Array) -> pa.Array:
            x = units.flatten().to_numpy().reshape(len(units), centres.shape[1])
            order = np.argsort(-(x @ centres.T), axis=1, kind="stable")[:, :visits].astype(np.int32)
            return pa.ListArray.from_arrays(np.arange(0, order.size + 1, visits, dtype=np.int32), order.ravel())

        return F.explode(of("unit"))

    def best(queries: pa.Table, members: pa.Table) -> pa.Table:
        matrix = lambda t: np.stack(t["unit"].to_numpy()) if t.num_rows else np.zeros((0, centres.shape[1]))
        (a, own), (b, ids) = ((matrix(t), t["vec_id"].to_numpy()) for t in (queries, members))
        by_id = np.argsort(ids)
        b, ids, found = b[by_id], ids[by_id], [(own[:0], ids[:0], np.zeros(0))]
        for start in range(0, len(a) if len(b) else 0, 256):
            likeness = a[start:start + 256] @ b.T
            likeness[own[start:start + 256, None] == ids] = -2
            top = np.argpartition(-likeness, k, axis=1)[:, :k] if len(ids) > k else np.broadcast_to(np.arange(len(ids)), likeness.shape)
            score = np.take_along_axis(likeness, top, axis=1)
            real = score > -2
            found.append((np.repeat(own[start:start + 256], real.sum(axis=1)), ids[top][real], score[real]))
        return pa.table([np.concatenate(column) for column in zip(*found)], names=["vec_id", "neighbor_id", "similarity"])

    at = queries.withColumn("cell", nearest(visits)).groupBy("cell")
    pairs = at.cogroup(members.withColumn("cell", nearest(1)).groupBy("cell")).applyInArrow(best, PAIR)
    return top_k_per_group(pairs, ["vec_id"], [F.desc("similarity"), "neighbor_id"], k).drop("rank")


def nearest_neighbours(rows: DataFrame, vector: str = "embedding", k: int = 10, share: float = 0.96) -> DataFrame:
    """(vec_id, neighbor_id, similarity): ``k`` other vectors with nearly the largest cosine for every vector of ``rows``.

    Similarities are exact; the search aims at ``share`` of the true neighbours.  Vectors without a direction
    are left out, only vectors of one length are compared, and each gets all others if there are no more than ``k``.
    Equal vectors are searched for once, however many there are; of these, the ones with the smallest ids are neighbours.
    """
    spark = rows.sparkSession
    units = stored(unit_vectors(rows, vector).withColumn("size", F.size("unit")), spark, "unit-vectors", "size")
    found = []
    for size, in units.select("size").distinct().collect():
        own = units.filter(F.col("size") == size).drop("size")
        first = top_k_per_group(own, ["unit"], ["vec_id"], k + 1).groupBy("unit").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
        classes = stored(first.select(F.col("ids")[0].alias("vec_id"), "unit", "ids"), spark, "distinct-vectors")
        n = classes.count()
        drawn = classes.filter(F.pmod(F.xxhash64("vec_id"), F.lit(2**31)) < int(min(1, SAMPLE / n) * 2**31)).select("vec_id", "unit").toPandas()
        in_order = drawn.sort_values("vec_id")["unit"].to_numpy()
        sample = np.stack(np.random.default_rng(0).permutation(in_order))
        centres, visits = choose_cells(sample, n, k, share)
        alone = classes.filter(F.size("ids") <= k)
        near = stored(_search(alone, classes, centres, visits, k), spark, "near-vectors")
        # cells around a vector may hold too few others: such vectors are compared with all
        few = alone.join(near.groupBy("vec_id").count().filter(F.col("count") >= min(k, n - 1)), "vec_id", "left_anti")
        if visits < len(centres) and not few.isEmpty():
            near = near.join(few, "vec_id", "left_anti").unionByName(_search(few, classes, centres, len(centres), k))
        others = near.join(classes.select(F.col("vec_id").alias("neighbor_id"), "ids"), "neighbor_id")
        listed = others.groupBy("vec_id").agg(F.flatten(F.transform(
            F.sort_array(F.collect_list(F.struct((-F.col("similarity")).alias("d"), "ids"))),
            lambda o: F.transform(o["ids"], lambda i: F.struct(i.alias("neighbor_id"), (-o["d"]).alias("similarity"))))).alias("near"))
        known = classes.join(listed, "vec_id", "left").select("unit", "ids", "near")
        copies = F.transform(F.filter("ids", lambda i: i != F.col("vec_id")), lambda i: F.struct(i.alias("neighbor_id"), F.lit(1.0).alias("similarity")))
        none = F.filter(copies, lambda _: F.lit(False))
        ten = F.slice(F.concat(copies, F.coalesce("near", none)), 1, k)
        found.append(own.join(known, "unit").select("vec_id", F.explode(ten).alias("_n")).select("vec_id", "_n.*"))
    result = spark.createDataFrame([], PAIR)
    for part in found:
        result = result.unionByName(part)
    return result
