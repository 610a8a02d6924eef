"""Hard negatives for contrastive training, read off a secondary sort of scored pairs.

Every anchor meets all other vectors in blocks.  A block sends on only what may still count: its best
rows with the anchor's label, and, once the anchor's positives are known, its best rows of other
labels within reach of each positive.  These pairs are dealt to partitions by anchor and sorted there by falling
score in one shuffle (a secondary sort, Spark's repartition-and-sort-within-partitions).  One pass down a partition opens a window at each positive and hands every negative to the
windows that hold it, so no anchor's pairs are ever gathered in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ordering import top_k_per_group
from tessera.sources.tables import stored

ANCHORS_AT_ONCE, ROWS_AT_ONCE = 2048, 32768
PAIR = "anchor_id long, score long, other boolean, vec_id long"
FOUND = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def whole_vectors(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows whose label and vector are not null and whose components are all present and finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col(vector).isNotNull() & ~bad)


def _scores(anchors: pa.Table, rows: pa.Table, scale: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each anchor of a block, its inner product with every row, as whole numbers."""
    a, b = (np.floor(scale * np.stack(t["vector"].to_numpy(zero_copy_only=False)).astype(np.float64)) for t in (anchors, rows))
    exact = a.shape[1] * max(1, np.abs(a).max(initial=0)) * max(1, np.abs(b).max(initial=0)) < 2**53
    a, b = (a, b) if exact else (a.astype(np.int64), b.astype(np.int64))
    for start in range(0, len(a), 64):
        for i, scores in enumerate((a[start:start + 64] @ b.T).astype(np.int64)):
            yield start + i, scores


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties by smaller id."""
    if len(scores) > 4 * k:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def _pairs(anchor_ids: list[int], scores: list[np.ndarray], other: bool, ids: list[np.ndarray]) -> pa.Table:
    sizes = [len(s) for s in scores]
    join = lambda parts: np.concatenate([np.zeros(0, dtype=np.int64), *parts])
    return pa.table({"anchor_id": np.repeat(np.array(anchor_ids, dtype=np.int64), sizes), "score": join(scores),
                     "other": np.full(sum(sizes), other), "vec_id": join(ids)})


def mine_hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
                        scale: int = 256) -> DataFrame:
    """The nearest rows of other labels that are clearly, but not too far, below each positive of each anchor.

    ``rows`` and ``anchors`` hold (vec_id, label, embedding).  A score is the inner product of two vectors whose
    components were rounded down to multiples of 1 / ``scale`` and multiplied by it, hence a whole number.
    An anchor's positives are the ``positives`` best other rows of its label; a positive's negatives are
    the ``negatives`` best rows of other labels with low% to high% of its score.  Higher scores come
    first, ties by smaller id.  Returns (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Rows with a null id, label, vector or component, or a component that is not finite, take no part;
    vectors of different lengths never meet.  Of several rows with one id, the one with the smallest label, then
    vector, counts.
    """
    spark = rows.sparkSession
    own = lambda df: whole_vectors(df).groupBy("vec_id").agg(F.min(F.struct("label", F.col("embedding").alias("vector"))).alias("_r")).select("vec_id", "_r.*")
    rows, anchors = stored(own(rows), spark, "scored-rows"), stored(own(anchors), spark, "anchors")
    wide, deep = -(-anchors.count() // ANCHORS_AT_ONCE), max(-(-rows.count() // ROWS_AT_ONCE), int(spark.conf.get("spark.sql.shuffle.partitions")))

    def dealt(df: DataFrame, by: str, parts: int, over: str, copies: int) -> DataFrame:
        """``df`` cut into ``parts``, each of which meets all ``copies`` parts of the other side."""
        cell = df.withColumn("size", F.size("vector")).withColumn(by, F.pmod(F.xxhash64("vec_id"), F.lit(max(1, parts))).cast("int"))
        return cell.withColumn(over, F.explode(F.sequence(F.lit(0), F.lit(max(1, copies) - 1))))

    cells = ["size", "wide", "deep"]
    blocks = dealt(rows, "deep", deep, "wide", wide)

    def nearest_of_label(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        names, own, found = anchors["vec_id"].to_pylist(), [], []
        if anchors.num_rows and rows.num_rows:
            for i, scores in _scores(anchors, rows, scale):
                same = np.flatnonzero((labels == anchors["label"][i].as_py()) & (ids != names[i]))
                best = same[_best(scores[same], ids[same], positives)]
                own.append(scores[best])
                found.append(ids[best])
        return _pairs(names[:len(own)], own, False, found)

    def negatives_in_reach(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        names, own, found = anchors["vec_id"].to_pylist(), [], []
        if anchors.num_rows and rows.num_rows:
            for i, scores in _scores(anchors, rows, scale):
                others, kept = np.flatnonzero(labels != anchors["label"][i].as_py()), []
                for p in set(anchors["reach"][i].as_py()):
                    held = others[(100 * scores[others] <= high * p) & (100 * scores[others] >= low * p)]
                    kept.append(held[_best(scores[held], ids[held], negatives)])
                kept = np.unique(np.concatenate(kept))
                own.append(scores[kept])
                found.append(ids[kept])
        return _pairs(names[:len(own)], own, True, found)

    def meet(anchors: DataFrame, score) -> DataFrame:
        return dealt(anchors, "wide", wide, "deep", deep).groupBy(*cells).cogroup(blocks.groupBy(*cells)).applyInArrow(score, PAIR)

    best = stored(top_k_per_group(meet(anchors, nearest_of_label), ["anchor_id"], [F.desc("score"), "vec_id"], positives).drop("rank"), spark, "positives")
    reach = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list("score").alias("reach"))
    pairs = best.unionByName(meet(anchors.join(reach, "vec_id"), negatives_in_reach))
    # a positive comes before the negatives of its score, which may lie in its window if the score is 0
    in_order = pairs.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "other", "vec_id")
    return in_order.mapInPandas(lambda batches: _read_windows(batches, negatives, low, high), FOUND)


def _read_windows(batches: Iterator[pd.DataFrame], negatives: int, low: int, high: int) -> Iterator[pd.DataFrame]:
    """Go down sorted pairs, keeping only the current anchor's open windows: [positive, its score, negatives so far]."""
    names = [field.split()[0] for field in FOUND.split(", ")]
    anchor, windows = None, []
    for batch in batches:
        found = []
        for anchor_id, score, other, vec_id in batch.itertuples(index=False, name=None):
            if anchor_id != anchor:
                anchor, windows = anchor_id, []
            if not other:
                windows.append([vec_id, score, 0])
                continue
            for window in windows:
                positive_id, top, n = window
                if n < negatives and low * top <= 100 * score <= high * top:
                    window[2] += 1
                    found.append((anchor, positive_id, n + 1, vec_id, top, score))
        yield pd.DataFrame(found, columns=names)
