"""Figures for all pairs of members, made by pairs of blocks so that single pairs never cross the network.

Members are dealt into blocks by their hash.  Each task gets the rows of two blocks and returns finished
figures for their pairs, so what is shuffled is every row once per block instead of every pair once per group.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators import ordering
from tessera.sources.tables import stored


def _block_pairs(rows: DataFrame, member: str, blocks: int):
    """``rows`` grouped by every two blocks of members; column ``_own`` holds a row's own block."""
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    dealt = rows.withColumn("_own", F.pmod(F.xxhash64(member), F.lit(blocks)).cast("int")).withColumn("_other", other)
    return dealt.withColumns({"_row": F.least("_own", "_other"), "_column": F.greatest("_own", "_other")}).drop("_other").groupBy("_row", "_column")


def _sides(rows: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame, bool]:
    row, column = rows["_row"].iloc[0], rows["_column"].iloc[0]
    return rows[rows["_own"] == row], rows[rows["_own"] == column], row == column


def _frame(named: dict, **numbers) -> pd.DataFrame:
    """Columns of names, kept as plain objects so that an empty or joined column reaches Arrow in one piece, and of numbers."""
    return pd.DataFrame({**{c: pd.Series(np.asarray(v), dtype=object) for c, v in named.items()}, **numbers})


def shared_groups(members: DataFrame, group: str, member: str, value: str | None = None, pairs_per_task: int = 2_000_000) -> DataFrame:
    """Every two members with a group in common, as ``<member>_a`` < ``<member>_b``, and the number ``n`` of groups they share.

    ``members`` must hold distinct (group, member) rows; a null group or member has no pairs.  With ``value``, an integer
    column that is the same in all rows of a group, the ``least`` and ``most`` value of the shared groups come too.
    """
    own = F.col(value).cast("long") if value else F.lit(0).cast("long")
    rows = stored(members.dropna(subset=[group, member]).select(F.col(group).alias("group"), F.col(member).alias("member"), own.alias("value")),
                  members.sparkSession, "members")
    n_pairs = rows.groupBy("group").agg(F.count(F.lit(1)).cast("double").alias("n")).agg(F.sum(F.col("n") * F.col("n")) / 2).first()[0] or 0
    kind = rows.schema["member"].dataType.simpleString()

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        codes, names = pd.factorize(rows["member"], sort=True)
        left, right, same = _sides(rows.assign(member=codes, group=pd.factorize(rows["group"])[0]))
        right = right.sort_values("group")
        first = np.searchsorted(right["group"], left["group"], "left")
        n = np.searchsorted(right["group"], left["group"], "right") - first
        upto, a, b, values = np.cumsum(n), left["member"].to_numpy(), right["member"].to_numpy(), left["value"].to_numpy()
        found = []
        for part in np.split(np.arange(len(left)), np.searchsorted(upto, np.arange(pairs_per_task, n.sum(), pairs_per_task))):
            at = np.repeat(part, n[part])
            x, y = a[at], b[first[at] + np.arange(len(at)) - np.repeat(np.cumsum(n[part]) - n[part], n[part])]
            kept = (x < y) if same else slice(None)  # within one block every pair comes up in both orders
            keys = (np.minimum(x, y) * len(names) + np.maximum(x, y))[kept]
            found.append(pd.DataFrame({"key": keys, "value": values[at][kept]}).groupby("key")["value"].agg(n="size", least="min", most="max"))
        whole = found[0] if len(found) == 1 else pd.concat(found).groupby(level=0).agg({"n": "sum", "least": "min", "most": "max"})
        keys, names = whole.index.to_numpy(dtype=np.int64), np.asarray(names)
        return _frame({"a": names[keys // len(names)], "b": names[keys % len(names)]}, **{c: whole[c].to_numpy() for c in whole})

    blocks = max(1, math.ceil(math.sqrt(2 * n_pairs / pairs_per_task)))
    pairs = _block_pairs(rows, "member", blocks).applyInPandas(count, f"a {kind}, b {kind}, n long, least long, most long")
    return pairs.select(F.col("a").alias(f"{member}_a"), F.col("b").alias(f"{member}_b"), "n", *(["least", "most"] if value else []))


def correlated_series(series: DataFrame, member: str, at: str, value: str, length: int, least: float, cells: int = 4_000_000) -> DataFrame:
    """Every two series with a Pearson correlation of ``least`` or more, as ``<member>_a`` < ``<member>_b`` with ``corr``.

    ``series`` has one row per member and position ``at`` (from 0, below ``length``); positions without a row count as 0.
    A block holds about ``cells`` values.
    """
    points = series.groupBy(F.col(member).alias("member")).agg(F.collect_list(F.col(at).cast("int")).alias("at"), F.collect_list(F.col(value).cast("double")).alias("x"))
    points = stored(points, series.sparkSession, "series")
    blocks = max(1, math.ceil(points.count() * length / cells))

    def matrix(rows: pd.DataFrame) -> np.ndarray:
        x = np.zeros((len(rows), length))
        for i, (places, values) in enumerate(zip(rows["at"], rows["x"])):
            x[i, places] = values
        return x

    def correlate(rows: pd.DataFrame) -> pd.DataFrame:
        left, right, same = _sides(rows)
        right, names_b = matrix(right), right["member"].to_numpy()
        sum_b, var_b = right.sum(axis=1), (right**2).sum(axis=1) - right.sum(axis=1) ** 2 / length
        found = []
        for start in range(0, len(left), 256):
            part = left.iloc[start:start + 256]
            x, names_a = matrix(part), part["member"].to_numpy()
            sum_a, var_a = x.sum(axis=1), (x**2).sum(axis=1) - x.sum(axis=1) ** 2 / length
            with np.errstate(divide="ignore", invalid="ignore"):
                corr = (x @ right.T - np.outer(sum_a, sum_b) / length) / np.sqrt(np.outer(var_a, var_b))
            i, j = np.nonzero((corr >= least) & np.isfinite(corr))
            found += [(*sorted(p), c) for *p, c in zip(names_a[i], names_b[j], corr[i, j]) if p[0] < p[1] or not same]
        a, b, corr = zip(*found) if found else ([], [], [])
        return _frame({"a": a, "b": b}, corr=np.array(corr, dtype=np.float64))

    kind = points.schema["member"].dataType.simpleString()
    return _block_pairs(points, "member", blocks).applyInPandas(correlate, f"a {kind}, b {kind}, corr double").toDF(f"{member}_a", f"{member}_b", "corr")


def strongest_links(members: DataFrame, links: DataFrame, group: str, member: str, k: int, rows_per_task: int = 500_000, links_per_task: int = 2_000_000) -> DataFrame:
    """The ``k`` members outside each group with the largest sum of links from its members, as (group, rank, member, score).

    ``links`` has columns ``source``, ``target`` and an integer ``weight`` above 0; ties go to the smaller member.  Groups meet the links in
    parts: each task holds some groups and all links to some targets, and returns only the best of those targets for each group.
    """
    group_parts = math.ceil(max(1, members.count()) / rows_per_task)
    link_parts = math.ceil(max(1, links.count()) / links_per_task)
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    part = lambda c, parts: F.pmod(F.xxhash64(c), F.lit(parts)).cast("int")
    left = members.dropna(subset=[group, member]).select(F.col(group).alias("group"), F.col(member).alias("member"), part(group, group_parts).alias("_g"), every(link_parts).alias("_t"))
    right = links.select("source", "target", "weight", part("target", link_parts).alias("_t"), every(group_parts).alias("_g"))

    def best(rows: pd.DataFrame, links: pd.DataFrame) -> pd.DataFrame:
        targets, names = pd.factorize(links["target"], sort=True)
        sources, known = pd.factorize(links["source"])
        order = np.argsort(sources, kind="stable")
        targets, weights = targets[order], links["weight"].to_numpy(dtype=np.float64)[order]
        ends = np.cumsum(np.bincount(sources, minlength=len(known)))
        starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
        source, target = pd.Index(known).get_indexer(rows["member"]), pd.Index(names).get_indexer(rows["member"])
        found = []
        for name, at in rows.groupby("group").indices.items():
            spans = [slice(starts[s], ends[s]) for s in source[at] if s >= 0]
            if not spans:
                continue
            score = np.bincount(np.concatenate([targets[s] for s in spans]), np.concatenate([weights[s] for s in spans]), len(names))
            score[target[at][target[at] >= 0]] = 0
            top = np.flatnonzero(score >= max(1, np.partition(score, -k)[-k] if len(score) > k else 1))
            top = top[np.argsort(-score[top], kind="stable")][:k]
            found.append((np.full(len(top), name, dtype=object), np.asarray(names)[top], score[top].astype(np.int64)))
        group, member, score = [np.concatenate(c) for c in zip(*found)] if found else ([], [], np.array([], dtype=np.int64))
        return _frame({"group": group, "member": member}, score=score)

    kinds = left.schema["group"].dataType.simpleString(), left.schema["member"].dataType.simpleString()
    found = left.groupBy("_g", "_t").cogroup(right.groupBy("_g", "_t")).applyInPandas(best, f"group {kinds[0]}, member {kinds[1]}, score long")
    top = ordering.top_k_per_group(found, ["group"], [F.col("score").desc(), F.col("member")], k)
    return top.select(F.col("group").alias(group), "rank", F.col("member").alias(member), "score")
