"""The trie of shared conversation beginnings, built by halving sequences as in the van Emde Boas layout.

A sequence is cut at half of the height that holds it.  What lies above the cuts forms an upper trie,
what lies below each cut prefix a lower one, and both are halved again.  Equal pieces become
one row before each cut, so a beginning that millions of conversations share is handled once.
All tries of one height are cut in one pass; passes grow with the logarithm of the longest
conversation.  When only single turns are left, these are the nodes, and sums over the subtrees are put together on
the way back: what hangs below a cut prefix is added to the nodes above the cut.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.mixing import word_count
from tessera.sources.tables import stored

PATH = "array<struct<name: binary, parent: binary, depth: int, words: long>>"
NODE = ["name", "parent", "depth"]
#: Height of the upper trie that was cut off right above a node: the largest power of two that divides its depth.
CUT_AT = "depth & -depth"


def conversation_turns(rows: DataFrame) -> DataFrame:
    """(conv_id, turns) from rows (conv_id, turn, role, text): per turn, in order, a digest of role and text and its words.

    A null turn comes first, a null role or text is empty; rows that share a turn are ordered by role, then digest.
    Rows without conv_id are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", role.alias("role"), F.unhex(F.md5(F.concat_ws(":", F.char_length(role), role, text))).alias("key"), word_count(text).alias("words"))
    turns = F.transform(F.sort_array(F.collect_list(turn)), lambda t: F.struct(t["key"].alias("key"), t["words"].alias("words")))
    return rows.filter("conv_id is not null").groupBy("conv_id").agg(turns.alias("turns"))


def _named_path(turns: Column) -> Column:
    """Each beginning of a conversation, from the empty one on, named by a digest of its parent's name and its last turn."""
    node = pa.struct([("name", pa.binary()), ("parent", pa.binary()), ("depth", pa.int32()), ("words", pa.int64())])

    @F.arrow_udf(PATH)
    def of_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            paths = []
            for listed in batch:
                path = [(b"", None, 0, 0)]
                for depth, turn in enumerate(listed.as_py() or (), 1):
                    parent = path[-1][0]
                    path.append((hashlib.md5(parent + turn["key"]).digest(), parent, depth, turn["words"]))
                paths.append([dict(zip(node.names, n)) for n in path])
            yield pa.array(paths, pa.list_(node))

    return of_batches(turns)


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _merged(pieces: DataFrame) -> DataFrame:
    """Equal pieces as one row with its smallest conversation and number of conversations."""
    return pieces.groupBy("path").agg(F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"))


def _halvings(path: Column) -> Column:
    """How often a piece is halved until single turns are left."""
    return F.when(F.size(path) > 1, F.length(F.bin(F.size(path) - 1))).otherwise(0)


def _halves(pieces: DataFrame, height: int) -> DataFrame:
    halves = F.array(F.slice("path", 1, height), F.slice("path", height + 1, height))
    return pieces.select(F.explode(halves).alias("path"), "conv_id", "n_convs")


def prefix_trie(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes of the trie of ``conversations`` (conv_id, turns), and the node (name) at which each conversation (conv_id) ends.

    ``turns`` comes from :func:`conversation_turns`; a null or empty list ends at the root.  A node stands for
    the conversations that begin with its turns: ``conv_id`` is the smallest and ``n_convs`` their number,
    ``parent_conv_id`` the parent's smallest (null at the root), ``n_children`` and ``n_leaves`` count children and
    childless nodes of its subtree, and ``saved_tokens`` sums up, over the subtree, the words of each
    node's last turn times the conversations beyond the first.  No conversations give no nodes.
    """
    spark = conversations.sparkSession
    paths = stored(conversations.filter("conv_id is not null").select("conv_id", _named_path(F.col("turns")).alias("path")), spark, "conversation-paths")
    whole = stored(_merged(paths.withColumn("n_convs", F.lit(1).cast("long"))).withColumn("halvings", _halvings(F.col("path"))),
                   spark, "distinct-conversations", "halvings")
    heights = [1 << i for i in reversed(range(whole.agg(F.max("halvings")).first()[0] or 0))]
    cut: dict[int, DataFrame] = {}

    def pieces(halvings: int) -> DataFrame:
        """Pieces, of all that has been cut so far, that have so many halvings to go."""
        halves = [_halves(p, h).withColumn("halvings", _halvings(F.col("path"))) for h, p in cut.items()]
        return _merged(_union([whole, *halves]).filter(F.col("halvings") == halvings))

    for height in heights:
        cut[height] = stored(pieces(height.bit_length()), spark, f"pieces-above-{height}")
    single = pieces(0).select(F.col("path")[0].alias("_n"), "conv_id", "n_convs").select("_n.*", "conv_id", "n_convs")
    nodes = stored(single, spark, "trie-nodes")
    children = nodes.filter("parent is not null").groupBy(F.col("parent").alias("name")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, "name", "left").fillna(0, ["n_children"]).withColumn("cut_at", F.expr(CUT_AT))
    nodes = stored(nodes, spark, "trie-nodes-with-children", "cut_at")

    sums = [F.sum(c).alias(c) for c in ("n_leaves", "saved_tokens")]
    totals = [nodes.select(*NODE, "cut_at", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                           ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))]
    for height in reversed(heights):
        hanging = (_union(totals).filter(F.col("cut_at") == height)
                   .groupBy(F.col("parent").alias("_cut")).agg(*sums))
        upper = cut[height].select(F.slice("path", 1, height).alias("_path")).distinct().withColumn("_cut", F.element_at("_path", -1)["name"])
        grafted = hanging.join(upper, "_cut").select(F.explode("_path").alias("_n"), "n_leaves", "saved_tokens").select("_n.*", "n_leaves", "saved_tokens")
        totals.append(stored(grafted.groupBy(*NODE).agg(*sums).withColumn("cut_at", F.expr(CUT_AT)), spark, f"grafted-above-{height}", "cut_at"))

    parents = nodes.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(_union(totals).groupBy("name").agg(*sums), "name").join(parents, "parent", "left")
    ends = paths.select(F.element_at("path", -1)["name"].alias("name"), "conv_id")
    return found.select("name", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"), ends
