"""Graph patterns over edge tables: degrees, PageRank, connected components, neighbourhoods,
triangles and label propagation.

Iterative algorithms are loops of joins and aggregations.  Lineage is cut with a reliable
``checkpoint()`` (written under ``spark.checkpoint.dir``) every few rounds, so a lost executor
recomputes at most a few rounds and plans stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera import session


def _cut(df: DataFrame) -> DataFrame:
    session.checkpoint_root(df.sparkSession)
    return df.checkpoint()


def undirected(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct unordered pairs (a < b) of an edge list, self-loops dropped."""
    return (edges.filter(F.col(src) != F.col(dst))
            .select(F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b")).distinct())


def pagerank(nodes: DataFrame, edges: DataFrame, rounds: int, damping: float = 0.85,
             node: str = "node", src: str = "src", dst: str = "dst", checkpoint_every: int = 5) -> DataFrame:
    """PageRank with a fixed number of rounds: rank = (1 - d) + d * sum(rank(src) / out_degree(src)).

    Every node starts at 1.0; nodes without in-edges fall to ``1 - d``; nodes without out-edges
    keep their row and pass nothing on.  Returns (node, rank).
    """
    out_deg = edges.groupBy(src).agg(F.count(F.lit(1)).alias("_out"))
    e = _cut(edges.select(src, dst).join(out_deg, src))
    ranks = nodes.select(F.col(node).alias("_n"), F.lit(1.0).alias("rank"))
    for i in range(rounds):
        share = (e.join(ranks.withColumnRenamed("_n", src), src)
                 .groupBy(dst).agg(F.sum(F.col("rank") / F.col("_out")).alias("_in")))
        ranks = (ranks.select("_n").join(share.withColumnRenamed(dst, "_n"), "_n", "left")
                 .select("_n", (F.lit(1.0 - damping) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("rank")))
        if (i + 1) % checkpoint_every == 0:
            ranks = _cut(ranks)
    return ranks.withColumnRenamed("_n", node)


def connected_components(nodes: DataFrame, pairs: DataFrame, node: str = "node") -> DataFrame:
    """Label every node with the smallest node id of its component (alternating star contraction).

    ``pairs`` holds undirected edges as columns ``a`` and ``b``.  Each round runs the large-star
    and small-star steps of Kiveris et al. (2014), which converge in O(log n) rounds even on long
    paths; the loop ends when a round leaves the edges as they were.  Returns (node, component).
    """
    def smaller_first(df: DataFrame) -> DataFrame:
        return (df.filter(F.col("u") != F.col("v"))
                .select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct())

    def digest(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v") % F.lit(2**31))).first())

    edges = _cut(smaller_first(pairs.select(F.col("a").alias("u"), F.col("b").alias("v"))))
    before, now = None, digest(edges)
    while now != before and now[0]:
        # large star: every node links its larger neighbours to the smallest of itself and its neighbours
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = (both.join(smallest, "u").filter(F.col("v") > F.col("u"))
                 .select(F.col("v").alias("x"), F.col("m").alias("y")).distinct())
        # small star: every node links itself and its smaller neighbours to the smallest of them
        smallest = large.groupBy("x").agg(F.min("y").alias("m"))
        small = (large.join(smallest, "x").select(F.col("y").alias("u"), F.col("m").alias("v"))
                 .unionByName(smallest.select(F.col("x").alias("u"), F.col("m").alias("v"))))
        edges = _cut(smaller_first(small))
        before, now = now, digest(edges)
    # every component is now a star around its smallest node; both sides of the join lie by node already, so a merge moves no rows
    labels = edges.groupBy(F.col("v").alias(node)).agg(F.min("u").alias("component"))
    return (nodes.select(node).distinct().join(labels.hint("merge"), node, "left")
            .select(node, F.coalesce("component", F.col(node)).alias("component")))
