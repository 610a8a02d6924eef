"""Operators checked against brute-force Python on small tables built here, odd rows included."""

import itertools
import math
import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F
from tessera.operators import eventlog, graph, joins, ordering, spatial, text
from tessera.sources.accesslog import parse_access_log


def test_sessionize_matches_sequential_scan(spark):
    rnd = random.Random(3)
    base = datetime(2026, 3, 1)
    rows = []
    for actor in ["hot", "a", "b", None]:
        t = base
        n = 400 if actor == "hot" else 25
        for i in range(n):
            t += timedelta(seconds=rnd.choice([5, 600, 1800, 1801, 7200, 86400]))
            rows.append((actor, t, f"/p{i % 7}", i))
    rows.append(("a", rows[30][1], "/dup", 999))  # same time as another event of the actor
    df = spark.createDataFrame(rows, "actor string, ts timestamp_ntz, path string, seq int")
    got = {(r.actor, r.seq): r.visit_start for r in
           eventlog.sessionize(df, "actor", "ts", 1800, order=["path", "seq"], bucket_seconds=3600).collect()}
    expected = {}
    for actor, group in itertools.groupby(sorted(rows, key=lambda r: (str(r[0]), r[1], r[2], r[3])),
                                          key=lambda r: r[0]):
        start, prev = None, None
        for a, t, p, s in group:
            if prev is None or (t - prev).total_seconds() > 1800:
                start = t
            expected[(a, s)] = start
            prev = t
    assert got == expected


def test_co_member_pairs_cuts_groups_into_blocks(spark):
    members = [("g1", f"m{i}") for i in range(60)] + [("g2", "x"), ("g2", "y"), ("g3", "z")]
    df = spark.createDataFrame([(*row, i) for i, row in enumerate(members)] + [(None, "x", 0), (None, "y", 0), ("g2", None, 0)],
                               "grp string, member string, n int")
    number = {row: i for i, row in enumerate(members)}
    got = sorted(tuple(r) for r in eventlog.co_member_pairs(df, "grp", "member", "n", block_size=7).collect())
    expected = sorted((g, a, number[g, a], b, number[g, b]) for g, ms in itertools.groupby(members, key=lambda r: r[0])
                      for (_, a), (_, b) in itertools.combinations(sorted(ms), 2))
    assert got == expected


def test_number_rows_is_consecutive(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k"))
    out = ordering.number_rows(df, [F.col("k")], partitions=7).orderBy("k").collect()
    assert [r.row_no for r in out] == list(range(1, 5001))
    assert [r.k for r in out] == sorted(r.k for r in out)


def test_jaccard_join_is_exact(spark):
    rnd = random.Random(5)
    vocab = [f"t{i}" for i in range(40)]
    sets = {d: set(rnd.sample(vocab, rnd.randint(5, 15))) for d in range(40)}
    sets[100] = set(sets[1])
    sets[101] = set(list(sets[2])[:-1]) | {"extra"}
    rows = [(d, t) for d, s in sets.items() for t in s]
    df = spark.createDataFrame(rows, "doc long, term string")
    got = {(r.doc_a, r.doc_b): r.jaccard for r in text.jaccard_join(df, "doc", "term", 0.5).collect()}
    expected = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.5:
            expected[(a, b)] = j
    assert got.keys() == expected.keys()
    assert all(math.isclose(got[k], expected[k]) for k in got)


def test_connected_components_match_union_find(spark):
    rnd = random.Random(11)
    edges = [(rnd.randint(0, 80), rnd.randint(0, 80)) for _ in range(60)] + [(i, i + 1) for i in range(100, 140)]
    nodes = list(range(0, 81)) + list(range(100, 141)) + [500]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for n in nodes:
        comp.setdefault(find(n), []).append(n)
    expected = {n: min(members) for members in comp.values() for n in members}
    e = spark.createDataFrame(edges, "a long, b long")
    nd = spark.createDataFrame([(n,) for n in nodes], "node long")
    got = {r.node: r.component for r in graph.connected_components(nd, e, "node").collect()}
    assert got == expected


def test_asof_join_picks_latest_at_or_before(spark):
    base = datetime(2026, 3, 1)
    rights = [("r", i, base + timedelta(hours=h)) for i, h in [(1, 0), (2, 5), (3, 5), (4, 50)]]
    rights += [("other", 9, base)]
    lefts = [(100 + h, "r", base + timedelta(hours=h)) for h in [-1, 0, 4, 5, 6, 49, 51, 200]] + [(300, "none", base)]
    L = spark.createDataFrame(lefts, "lid long, key string, ts timestamp_ntz")
    R = spark.createDataFrame([(k, i, t) for k, i, t in rights], "key string, rid long, ts timestamp_ntz")
    got = {r.lid: (r.m.id if r.m else None) for r in
           joins.asof_join(L, R, "key", "ts", "lid", "rid", [], bucket_seconds=3600 * 24, out="m").collect()}
    expected = {}
    for lid, k, t in lefts:
        cands = [(rt, rid) for rk, rid, rt in rights if rk == k and rt <= t]
        expected[lid] = max(cands)[1] if cands else None
    assert got == expected


def test_skyline_matches_brute_force(spark):
    rnd = random.Random(2)
    rows = [(f"p{i}", rnd.randint(0, 30), rnd.randint(0, 30), rnd.randint(0, 30)) for i in range(400)]
    rows += [("tie1", 31, 31, 31), ("tie2", 31, 31, 31)]
    df = spark.createDataFrame(rows, "id string, a long, b long, c long").repartition(9)
    got = sorted(r.id for r in ordering.skyline(df, "id", ["a", "b", "c"]).collect())

    def dominates(x, y):
        return all(p >= q for p, q in zip(x[1:], y[1:])) and any(p > q for p, q in zip(x[1:], y[1:]))

    expected = sorted(r[0] for r in rows if not any(dominates(o, r) for o in rows))
    assert got == expected


def test_count_min_never_underestimates(spark):
    rnd = random.Random(4)
    items = [f"w{min(int(rnd.paretovariate(1.2)), 500)}" for _ in range(20000)]
    df = spark.createDataFrame([(x,) for x in items], "k string")
    got = {r.k: r.approx_n for r in text.count_min_heavy(df, "k", eps=0.001, delta=0.01, threshold_share=0.001).collect()}
    true = {}
    for x in items:
        true[x] = true.get(x, 0) + 1
    heavy = {k for k, v in true.items() if v >= 0.001 * len(items)}
    assert heavy <= got.keys()
    assert all(got[k] >= true.get(k, 0) for k in got)


def test_coalesce_intervals_merges_touching_periods(spark):
    rows = [("x", "2000-01-01", "2000-12-31"), ("x", "2001-01-01", "2001-06-30"), ("x", "2001-08-01", "2002-01-01"),
            ("x", "2001-09-01", "2001-10-01"), (None, "1990-01-01", "1991-01-01")]
    df = spark.createDataFrame(rows, "k string, b string, e string").select(
        "k", F.to_date("b").alias("beg"), F.to_date("e").alias("end"))
    out = spatial.coalesce_intervals(df, ["k"], "beg", "end", touch=F.expr("INTERVAL 1 DAY"))
    spans = sorted({(r.k, str(r.span_beg)) for r in out.collect()}, key=str)
    assert spans == sorted({("x", "2000-01-01"), ("x", "2001-08-01"), (None, "1990-01-01")}, key=str)


def test_parse_access_log_splits_every_line(spark):
    # log lines made up for the test, including malformed ones
    lines = [
        ('a.log', 1, '1.2.3.4 - - [09/Mar/2026:14:43:20 -0500] "GET /x?q=1 HTTP/1.1" 200 681 "http://r.test/" "curl/8"'),
        ('a.log', 2, '1.2.3.4 - - [09/mar/2026:23:59:59 +0130] "-" 404 - "-" "agent"'),
        ('a.log', 3, '1.2.3.4 - - [31/Feb/2026:00:00:00 +0000] "GET / HTTP/1.1" 200 1 "-" "x"'),
        ('a.log', 4, 'garbage'),
        ('a.log', 5, ''),
        ('a.log', 6, None),
    ]
    df = spark.createDataFrame(lines, "log_file string, line_no long, line string")
    good, bad = parse_access_log(df)
    g = {r.line_no: r for r in good.collect()}
    assert sorted(g) == [1, 2] and sorted(r.line_no for r in bad.collect()) == [3, 4, 5, 6]
    assert g[1].requested_at == datetime(2026, 3, 9, 19, 43, 20)
    assert g[1].uri_str == "/x?q=1" and g[1].bytesize == 681 and g[1].response_code == 200
    assert g[2].requested_at == datetime(2026, 3, 9, 22, 29, 59)
    assert g[2].http_method is None and g[2].uri_str is None and g[2].bytesize is None


def test_funnel_and_transitions(spark):
    df = spark.createDataFrame([(["/", "/a", "/search", "/", "/cart"],), (["/search", "/"],), ([],)], "trail array<string>")
    depth = [r.d for r in df.select(eventlog.funnel_depth(F.col("trail"), ["/", "/search", "/cart", "/checkout"])
                                    .alias("d")).collect()]
    assert depth == [3, 1, 0]
    steps = df.select(F.inline(eventlog.transition_steps(F.col("trail")))).collect()
    assert [(s.from_path, s.into_path) for s in steps][:5] == [("/", "/a"), ("/a", "/search"), ("/search", "/"),
                                                                ("/", "/cart"), ("/cart", "(exit)")]
