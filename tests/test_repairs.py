"""Markup, entities, keys, fits and stored logs at the edges of what they accept."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.functions.hashing import composite_key
from tessera.operators.stats import linear_fit
from tessera.plans import articles, geography, mentions, weblogs
from tessera.sources.accesslog import parse_access_log


def _one(spark, text, column):
    return spark.createDataFrame([(text,)], "t string").select(column(F.col("t"))).first()[0]


def test_templates_go_at_any_depth(spark):
    deep = "a {{1 {{2 {{3 {{4 {{5 {{6}} x}} x}} x}} x}} x}} b {{never closed"
    assert _one(spark, deep, articles.drop_templates).split() == ["a", "b", "never", "closed"]


def test_entities_and_keys(spark):
    assert _one(spark, "x&#00000065;&#99999999999999999999;", geography.decode_numeric_entities) == "xA&#99999999999999999999;"
    assert spark.sql("select cast(null as int) n, 'k' k").select(composite_key("n", "k")).first()[0] == "|k"


def test_fit_of_a_constant_is_null(spark):
    rows = spark.createDataFrame([(1.0, 5.0, 3.0), (2.0, 5.0, 5.0), (3.0, 5.0, 7.0)], "x double, flat double, y double")
    assert [rows.agg(*linear_fit("x", "flat")).first()[c] for c in ("corr", "slope", "intercept")] == [None] * 3
    fit = rows.agg(*linear_fit("x", "y")).first()
    assert all(abs(a - b) < 1e-9 for a, b in zip((fit.corr, fit.slope, fit.intercept), (1, 2, 1)))


def test_small_log_files_become_one_and_days_are_those_written(spark, root, tmp_path):
    lines = spark.read.parquet(f"{root}/sf0.001/weblog_lines.parquet")
    lines.repartition(40).write.parquet(str(tmp_path / "all/weblog_lines.parquet"))
    assert len(weblogs.compact_log_files(spark, str(tmp_path / "all")).inputFiles()) == 1
    assert weblogs.write_requests_by_day(spark, str(tmp_path / "all")).count() > 20
    lines.filter("line like '%05/Mar/2026:1%'").write.parquet(str(tmp_path / "day/weblog_lines.parquet"))
    assert weblogs.write_requests_by_day(spark, str(tmp_path / "day")).count() == 1


def test_log_pattern_is_applied_once(spark, root):
    good, bad = parse_access_log(spark.read.parquet(f"{root}/sf0.001/weblog_lines.parquet"))
    plan = good._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace(") == 1 and bad.filter("reason is null").count() == 0


def test_periods_that_end_before_they_begin_or_do_not_parse_are_left_out(spark, tmp_path):
    parks = [("a", "2000-01-01", None), ("b", "2000-01-01", "1990-01-01"), ("c", "2000-01-01", "soon"), ("d", "2003-05-01", "2004-06-30"), ("e", "then", None)]
    rows = spark.createDataFrame([(*p, "X", None, "US") for p in parks], "park_id string, beg_date string, end_date string, city string, state_id string, country_id string")
    rows.write.parquet(str(tmp_path / "parks.parquet"))
    pairs = geography.interval_overlap_pairs(spark, str(tmp_path)).collect()
    assert [(r.park_a, r.park_b, r.n_days) for r in pairs] == [("a", "d", 427)]
    years = {r.year: r.n_parks for r in geography.active_parks_per_year(spark, str(tmp_path)).collect()}
    assert min(years) == 2000 and years[2003] == 2 and years[2005] == 1


def test_points_that_are_not_finite_are_no_places(spark, tmp_path):
    points = [(0.0, 0.0), (4.0, 0.0), (0.0, 3.0), (1.0, 1.0), (float("nan"), 1.0), (9.0, float("inf")), (None, None)]
    fields = [f for f in geography.SIGHTING_SCHEMA if f.name not in ("lng", "lat", "state")]
    rows = spark.createDataFrame([("TX", *p) for p in points], "state string, lng float, lat float")
    rows.select("*", *[F.lit(None).cast("string").alias(f.name) for f in fields]).write.parquet(str(tmp_path / "sightings.parquet"))
    hull = geography.convex_hull_by_state(spark, str(tmp_path)).first()
    assert (hull.n_sightings, hull.n_corners, hull.area) == (4, 3, 6.0)


def test_words_are_found_before_they_are_lower_cased(spark):
    assert _one(spark, "İstanbul, Rio", mentions.letter_words) == ["i̇stanbul", "rio"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ranks_and_neighbours_follow_links_between_articles_only(spark, root, folder):
    base = f"{root}/{folder}"
    nodes = {r.page_id for r in articles.article_link_graph(spark, base).collect()}
    links = {(r.src_page_id, r.dst_page_id) for r in articles.resolve_article_links(spark, base).collect()}
    edges = {(a, b) for a, b in links if a != b and a in nodes and b in nodes}
    out = {a: [d for s, d in edges if s == a] for a in nodes}
    rank = dict.fromkeys(nodes, 1.0)
    for _ in range(20):
        new = dict.fromkeys(nodes, 0.15)
        for a, b in edges:
            new[b] += 0.85 * rank[a] / len(out[a])
        rank = new
    got = {r.page_id: r["rank"] for r in articles.article_pagerank(spark, base).collect()}
    assert got.keys() == rank.keys() and all(abs(got[p] - rank[p]) < 1e-9 for p in rank)
    popular = sorted({b for _, b in edges}, key=lambda p: (-sum(b == p for _, b in edges), p))[:10]
    near = {(s, p): 1 if p in out[s] else 2 for s in popular for p in {*out[s], *(q for d in out[s] for q in out[d])} - {s}}
    assert {(r.seed, r.page_id): r.hops for r in articles.article_neighborhood(spark, base).collect()} == near
