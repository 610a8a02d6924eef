"""Ranks, bins, concentration, the link sample and chances of luck against plain Python."""

import bisect
import hashlib
import math
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tessera.functions.odds import binomial_tails
from tessera.operators.ordering import sums_before
from tessera.plans import articles, baseball


@pytest.fixture(scope="module")
def views(spark, root):
    return spark.read.parquet(f"{root}/odd/pagecounts.parquet").collect()


def test_sums_before_rows_of_groups(spark):
    rows = [(k, i, (i * 7) % 5) for k in "aab" for i in range(50 if k == "a" else 1)]
    rows = [(k, n, v) for n, (k, _, v) in enumerate(rows)]
    got = {(r.k, r.i): (r.n, r.s) for r in sums_before(spark.createDataFrame(rows, "k string, i long, v long"), ["k"], ["i"], n=F.lit(1), s="v").collect()}
    assert got == {(k, i): (sum(a == k and b < i for a, b, _ in rows), sum(v for a, b, v in rows if a == k and b < i)) for k, i, _ in rows}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sample_keeps_neighbourhoods(spark, root, folder):
    base = f"{root}/{folder}"
    nodes = {r.page_id for r in articles.article_link_graph(spark, base).collect()}
    links = {(r.src_page_id, r.dst_page_id) for r in articles.resolve_article_links(spark, base).collect()}
    edges = {(a, b) for a, b in links if a != b and a in nodes and b in nodes}
    seeds = {p for p in nodes if (int(hashlib.md5(f"42:{p}".encode()).hexdigest()[:13], 16) + 0.5) / 2**52 < 0.1}
    pages = seeds | {b for a, b in edges if a in seeds} | {a for a, b in edges if b in seeds}
    got = articles.linked_page_sample(spark, base).collect()
    assert {r.page_id: (r.is_seed, r.links) for r in got} == {p: (p in seeds, sorted(b for a, b in edges if a == p and b in pages)) for p in pages}


def tails(h, n, p):
    chances = [math.comb(n, k) * p**k * (1 - p)**(n - k) for k in range(n + 1)]
    return float(sum(chances[h:])), float(sum(chances[:h + 1]))


def test_odds_of_seasons(spark, root):
    lines = [r for r in baseball.season_batting_rates(spark, f"{root}/sf0.001").collect() if r.AB and 0 <= r.H <= r.AB]
    hits, bats = Counter(), Counter()
    for r in lines:
        hits[r.player_id] += r.H
        bats[r.player_id] += r.AB
    got = {(r.player_id, r.year_id): r for r in baseball.season_luck_odds(spark, f"{root}/sf0.001").collect()}
    assert len(got) == len(lines)
    for r in lines[::15]:
        season = got[r.player_id, r.year_id]
        assert (season.p_high, season.p_low) == pytest.approx(tails(r.H, r.AB, Fraction(hits[r.player_id], bats[r.player_id])), rel=1e-9)


def test_small_chances_keep_their_precision(spark):
    cases = [(h, n, a, 1000 - a) for h, n, a in [(300, 300, 100), (0, 600, 680), (5, 2000, 200), (400, 400, 999), (1, 400, 999), (0, 0, 500), (3, 9, 0), (9, 9, 1000)]]
    rows = spark.createDataFrame(cases, "h long, n long, p long, q long")
    high, low = binomial_tails(F.col("h"), F.col("n"), F.col("p") / 1000, F.col("q") / 1000)
    for r in rows.select("*", high.alias("high"), low.alias("low")).collect():
        want = (1, 1) if r.p in (0, 1000) else tails(r.h, r.n, Fraction(r.p, 1000))
        assert all(a == pytest.approx(b, rel=1e-9, abs=0) for a, b in zip((r.high, r.low), want) if b > 1e-300)
