"""Pairs of sets that cannot be alike are ruled out where they meet; no other pair is."""

import itertools
import random
import re

from tessera.operators import text


def test_unlike_sets_are_ruled_out_where_they_meet(spark):
    rng = random.Random(4)
    sets = {d: {f"t{t}" for t in rng.sample(range(120), 60)} for d in range(40)}
    sets[40] = (sets[0] | {"new"}) - {min(sets[0])}
    rows = spark.createDataFrame([(d, t) for d, ts in sets.items() for t in ts], "doc long, term string")
    together = rows.select("doc").distinct().selectExpr("'all' as g", "doc")
    assert text._possible_pairs(together, "g", rows, "doc", "term", 0.8).count() == 1
    jaccard = {(a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a, b in itertools.combinations(sets, 2)}
    possible = {tuple(r) for r in text._possible_pairs(together, "g", rows, "doc", "term", 0.4).collect()}
    assert {p for p, j in jaccard.items() if j >= 0.4} <= possible


def test_bands_shared_by_unlike_sets_make_no_candidates(spark):
    sets = {1: {"same"} | {f"a{i}" for i in range(9)}, 2: {"same"} | {f"b{i}" for i in range(9)}, 3: {"same"} | {f"a{i}" for i in range(8)}}
    rows = spark.createDataFrame([(d, t) for d, ts in sets.items() for t in ts], "doc long, term string")
    assert [tuple(r) for r in text.minhash_candidates(rows, "doc", "term", 200, 1, 0.5).collect()] == [(1, 3)]


def test_minhash_shuffles_terms_but_not_their_hashes(spark, capsys):
    rows = spark.createDataFrame([(1, "a"), (2, "a")], "doc long, term string")
    text.minhash_candidates(rows, "doc", "term", 30, 4, 0.5).explain()
    plan = capsys.readouterr().out
    assert "hashpartitioning(doc#" in plan
    assert not re.search(r"hashpartitioning\([^)]*_(i|band)#", plan)
