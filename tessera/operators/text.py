"""Text patterns: tokenising, word bags, set similarity joins, MinHash banding and count-min sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators import eventlog


def tokens(text: Column) -> Column:
    """Maximal runs of Unicode letters, lower-cased, in text order."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def word_bags(token_rows: DataFrame, doc: str, term: str = "term") -> DataFrame:
    """(doc, term, n) with each document's usages, distinct terms and singletons."""
    bag = token_rows.groupBy(doc, term).agg(F.count(F.lit(1)).alias("n"))
    per_doc = bag.groupBy(doc).agg(F.sum("n").alias("doc_usages"), F.count(F.lit(1)).alias("doc_terms"),
                                   F.count_if(F.col("n") == 1).alias("doc_singletons"))
    return bag.join(per_doc, doc)


def set_overlaps(pairs: DataFrame, sets: DataFrame, doc: str, term: str) -> DataFrame:
    """Exact |A n B| and Jaccard for candidate pairs (doc_a, doc_b) from distinct (doc, term) rows."""
    sizes = sets.groupBy(doc).agg(F.count(F.lit(1)).alias("_size"))
    ta = sets.select(F.col(doc).alias("doc_a"), F.col(term).alias("_t"))
    tb = sets.select(F.col(doc).alias("doc_b"), F.col(term).alias("_t"))
    shared = (pairs.join(ta, "doc_a").join(tb, ["doc_b", "_t"])
              .groupBy("doc_a", "doc_b").agg(F.count(F.lit(1)).alias("n_shared")))
    sa = sizes.select(F.col(doc).alias("doc_a"), F.col("_size").alias("_sa"))
    sb = sizes.select(F.col(doc).alias("doc_b"), F.col("_size").alias("_sb"))
    return (shared.join(sa, "doc_a").join(sb, "doc_b")
            .withColumn("jaccard", F.col("n_shared") / (F.col("_sa") + F.col("_sb") - F.col("n_shared")))
            .drop("_sa", "_sb"))


SIGNATURE = [f"_s{i}" for i in range(16)]


def parity_signatures(sets: DataFrame, doc: str, term: str) -> DataFrame:
    """(doc, _size, _s0 ...): each set's size and 1,024 bits, each telling whether an odd number of its terms falls on it.

    A term that only one of two sets holds turns one bit, so two signatures never differ in more bits than the sets do in terms.
    """
    placed = sets.select(doc, F.pmod(F.xxhash64(term), F.lit(64 * len(SIGNATURE))).cast("int").alias("_bit"))
    words = [F.expr(f"bit_xor(if(_bit div 64 = {i}, shiftleft(1L, _bit % 64), 0L))").alias(name) for i, name in enumerate(SIGNATURE)]
    return placed.groupBy(doc).agg(F.count(F.lit(1)).alias("_size"), *words)


def may_reach(threshold: float) -> Column:
    """Whether the signatures of a pair (columns ending in _a and _b) leave room for a Jaccard similarity of ``threshold``."""
    differing = reduce(Column.__add__, [F.bit_count(F.col(f"{s}_a").bitwiseXOR(F.col(f"{s}_b"))) for s in SIGNATURE])
    sizes = F.least("_size_a", "_size_b") >= F.greatest("_size_a", "_size_b") * threshold - 1e-9
    return sizes & (differing <= (F.col("_size_a") + F.col("_size_b")) * ((1 - threshold) / (1 + threshold)) + 1e-9)


def jaccard_join(sets: DataFrame, doc: str, term: str, threshold: float) -> DataFrame:
    """All document pairs with exact Jaccard >= ``threshold`` (prefix filtering).

    Terms are ordered rarest first; two sets reaching the threshold must share a term among the
    first ``|A| - ceil(t |A|) + 1`` of each, so candidates come only from an inverted index on
    those rare prefix terms.  Sizes and signatures rule out nearly all others where they meet, before exact verification.
    """
    df = sets.groupBy(term).agg(F.count(F.lit(1)).alias("_df"))
    ranked = sets.join(df, term).withColumn(
        "_pos", F.row_number().over(Window.partitionBy(doc).orderBy("_df", term))).withColumn(
        "_size", F.count(F.lit(1)).over(Window.partitionBy(doc)))
    prefix = ranked.filter(F.col("_pos") <= F.col("_size") - F.ceil(F.col("_size") * threshold - 1e-9) + 1)
    cand = _possible_pairs(prefix.select(term, doc).distinct(), term, sets, doc, term, threshold)
    return set_overlaps(cand, sets, doc, term).filter(F.col("jaccard") >= threshold - 1e-12)


def _possible_pairs(members: DataFrame, group: str, sets: DataFrame, doc: str, term: str, threshold: float) -> DataFrame:
    """Distinct pairs (doc_a < doc_b) of documents that share a group and may reach the threshold."""
    signed = members.join(parity_signatures(sets, doc, term), doc)
    pairs = eventlog.co_member_pairs(signed, group, doc, "_size", *SIGNATURE).filter(may_reach(threshold))
    return pairs.select(F.col(f"{doc}_a").alias("doc_a"), F.col(f"{doc}_b").alias("doc_b")).distinct()


def minhash_candidates(sets: DataFrame, doc: str, term: str, bands: int, rows: int, threshold: float, seed: int = 7) -> DataFrame:
    """Candidate pairs (doc_a < doc_b) sharing at least one MinHash band, without those that cannot reach ``threshold``.

    Each of ``bands * rows`` seeded hashes keeps its minimum per document, and each band's ``rows``
    minima are hashed into one bucket key.  The terms of a document are brought together first, so
    that terms are shuffled once and their many hashes never.
    """
    m = bands * rows
    h = sets.repartition(doc).select(doc, F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias("_i"), term).select(
        doc, "_i", F.xxhash64(F.col(term), F.col("_i"), F.lit(seed)).alias("_h"))
    mins = h.groupBy(doc, "_i").agg(F.min("_h").alias("_m"))
    keyed = mins.withColumn("_band", F.floor(F.col("_i") / rows)).groupBy(doc, "_band").agg(
        F.xxhash64(F.array_sort(F.collect_list(F.struct("_i", "_m")))).alias("_bucket"))
    members = keyed.select(F.concat_ws(":", F.col("_band").cast("string"), F.col("_bucket").cast("string")).alias("_g"),
                           doc).distinct()
    return _possible_pairs(members, "_g", sets, doc, term, threshold)


def count_min_heavy(items: DataFrame, key: str, eps: float, delta: float, threshold_share: float,
                    seed: int = 11) -> DataFrame:
    """Items whose count-min estimate reaches ``threshold_share`` of all items, with the estimate.

    The sketch holds ``depth x width`` counters (width = ceil(e / eps), depth = ceil(ln 1 / delta)),
    so its size is fixed by the error bounds, not by the data; estimates never fall below the true
    count and exceed it by at most ``eps * total`` with probability ``1 - delta``.  Only items whose
    every cell is heavy are looked up.
    """
    width = int(math.ceil(math.e / eps))
    depth = int(math.ceil(math.log(1.0 / delta)))
    cells = F.array(*[F.struct(F.lit(i).alias("_r"), F.pmod(F.xxhash64(F.col(key), F.lit(seed + i)), F.lit(width))
                               .alias("_c")) for i in range(depth)])
    occ = items.select(key, F.explode(cells).alias("_cell")).select(key, "_cell._r", "_cell._c")
    sketch = occ.groupBy("_r", "_c").agg(F.count(F.lit(1)).alias("_cnt"))
    total = items.count()
    threshold = threshold_share * total
    # at most total / threshold heavy cells per row: a size bound fixed by the threshold share
    heavy = F.broadcast(sketch.filter(F.col("_cnt") >= threshold))
    distinct_keys = (items.select(key, F.explode(cells).alias("_cell")).select(key, "_cell._r", "_cell._c")
                     .join(heavy, ["_r", "_c"]))
    est = distinct_keys.groupBy(key).agg(F.count_distinct("_r").alias("_rows"), F.min("_cnt").alias("approx_n"))
    return est.filter(F.col("_rows") == depth).select(key, "approx_n")
