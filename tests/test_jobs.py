"""Jobs without reference SQL, checked against brute force, exact round trips or held-out accuracy."""

import math
import os
import re
from collections import defaultdict
from datetime import datetime, timedelta

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from tessera.plans import articles, baseball, geography, weblogs

MONTHS = {m: i + 1 for i, m in enumerate(["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"])}
LOG = re.compile(r'^(\S+) (\S+) (\S+) \[(\d{2})/([A-Za-z]{3})/(\d{4}):(\d{2}):(\d{2}):(\d{2}) ([+-])(\d{2})(\d{2})\] '
                 r'"(?:(\S+) (\S+) (HTTP/\d\.\d)|-)" (\d{3}) (\d+|-) "([^"]*)" "([^"]*)"$')


def _py_requests(data_dir):
    rows = duckdb.sql(f"select log_file, line_no, line from '{data_dir}/weblog_lines.parquet'").fetchall()
    out = []
    for f, n, line in rows:
        m = LOG.match(line or "")
        if not m or m.group(5).lower() not in MONTHS:
            continue
        try:
            local = datetime(int(m.group(6)), MONTHS[m.group(5).lower()], int(m.group(4)), int(m.group(7)),
                             int(m.group(8)), int(m.group(9)))
        except ValueError:
            continue
        off = (int(m.group(11)) * 60 + int(m.group(12))) * (-1 if m.group(10) == "-" else 1)
        out.append({"log_file": f, "line_no": n, "ip": m.group(1), "t": local - timedelta(minutes=off), "uri": m.group(14)})
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sessionize_visits_brute_force(spark, root, folder):
    d = os.path.join(root, folder)
    reqs = [r for r in _py_requests(d) if r["uri"] is not None]
    by_ip = defaultdict(list)
    for r in reqs:
        by_ip[r["ip"]].append((r["t"], r["uri"].split("?")[0], r["log_file"], r["line_no"]))
    expected = set()
    for ip, evs in by_ip.items():
        evs.sort()
        visits, cur = [], []
        for e in evs:
            if cur and (e[0] - cur[-1][0]).total_seconds() > 1800:
                visits.append(cur)
                cur = []
            cur.append(e)
        visits.append(cur)
        for i, v in enumerate(visits, 1):
            expected.add((ip, i, v[0][0], v[-1][0], len(v), len({x[1] for x in v}), tuple(x[1] for x in v)))
    got = {(r.ip_address, r.visit_seq, r.start_at, r.end_at, r.n_pages, r.n_distinct_paths, tuple(r.trail))
           for r in weblogs.sessionize_visits(spark, d).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_covisit_edges_brute_force(spark, root, folder):
    d = os.path.join(root, folder)
    sets = defaultdict(set)
    for r in _py_requests(d):
        if r["uri"] is not None:
            sets[r["ip"]].add(r["uri"].split("?")[0])
    expected = defaultdict(int)
    for s in sets.values():
        for a in s:
            for b in s:
                if a != b:
                    expected[(a, b)] += 1
    got = {(r.from_path, r.into_path): r.n_visitors for r in weblogs.covisit_page_edges(spark, d).collect()}
    assert got == dict(expected)


def test_tile_pyramid_conserves_counts(spark, root):
    d = os.path.join(root, "sf0.01")
    pyr = {(r.zoom, r.quadkey): r.n_sightings for r in geography.sighting_tile_pyramid(spark, d).collect()}
    n_located = geography.located(spark, d).count()
    for z in range(2, 11):
        assert sum(v for (zz, _), v in pyr.items() if zz == z) == n_located
    for (z, q), v in pyr.items():
        if z < 10:
            assert v == sum(pyr.get((z + 1, q + c), 0) for c in "0123")
    tiles = geography.adaptive_sighting_tiles(spark, d).collect()
    assert sum(t.n_sightings for t in tiles) == n_located


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_near_duplicates_and_similar_articles(spark, root, folder):
    d = os.path.join(root, folder)
    sets = defaultdict(set)
    for r in articles.term_sets(spark, d).collect():
        sets[r.page_id].add(r.term)
    ids = sorted(sets)
    truth = {}
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
            if j >= 0.5:
                truth[(a, b)] = j
    near = {(r.page_a, r.page_b): r.jaccard for r in articles.near_duplicate_articles(spark, d).collect()}
    assert near.keys() == {k for k, v in truth.items() if v >= 0.8}
    approx = {(r.page_a, r.page_b): r.jaccard for r in articles.similar_articles_approx(spark, d).collect()}
    assert all(k in truth and math.isclose(v, truth[k]) for k, v in approx.items())
    for lo, need in ((0.8, 0.95), (0.6, 0.8)):
        want = [k for k, v in truth.items() if v >= lo]
        if want:
            assert sum(k in approx for k in want) / len(want) >= need


def test_pig_latin_rule(spark):
    df = spark.createDataFrame([(1, "Dördorvin elemzo"), (2, "string theory's cwm"), (3, "42 -- !")],
                               "page_id long, title string")
    got = {r.page_id: r.rewritten for r in df.select("page_id", articles.pig_latin(F.col("title")).alias("rewritten")).collect()}
    assert got == {1: "Dördorvinway elemzoway", 2: "ingstray eory'sthay mcway", 3: "42way"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_player_birth_dates_brute_force(spark, root, folder):
    from datetime import date

    d = os.path.join(root, folder)
    rows = duckdb.sql(f"select player_id, birth_year, birth_month, birth_day, beg_date, end_date "
                      f"from '{d}/people.parquet'").fetchall()

    def parse(s):
        try:
            return datetime.strptime(s, "%Y-%m-%d").date() if s and re.fullmatch(r"\d{4}-\d{2}-\d{2}", s) else None
        except ValueError:
            return None

    exp = {}
    for pid, y, m, dd, b, e in rows:
        try:
            birth = date(y, m or 1, dd or 1) if y is not None else None
        except ValueError:
            birth = None
        debut, final = parse(b), parse(e)
        exp[pid] = (birth, m is not None and dd is not None, debut, final,
                    (debut - birth).days if debut and birth else None, (final - debut).days if final and debut else None)
    got = {r.player_id: (r.birth_date, r.birth_date_exact, r.debut_date, r.final_date, r.debut_age_days, r.career_days)
           for r in baseball.player_birth_dates(spark, d).collect()}
    assert got == exp


def test_added_geography_jobs_brute_force(spark, root):
    d = os.path.join(root, "sf0.01")
    pts = duckdb.sql(f"select state, lng::double, lat::double from '{d}/sightings.parquet' "
                     f"where lng is not null and lat is not null and state is not null").fetchall()
    by_state = defaultdict(list)
    for st, x, y in pts:
        by_state[st].append((x, y))
    got = {r.state: r for r in geography.sighting_state_hulls(spark, d).collect()}
    assert set(got) == set(by_state)
    for st, p in by_state.items():
        h = geography._hull(p)
        area = abs(sum(h[i][0] * h[(i + 1) % len(h)][1] - h[(i + 1) % len(h)][0] * h[i][1] for i in range(len(h)))) / 2
        assert got[st].n_sightings == len(p) and got[st].n_vertices == len(h)
        assert math.isclose(got[st].area_deg2, area, rel_tol=1e-9, abs_tol=1e-9)
        assert {(v.lng, v.lat) for v in got[st].hull} == set(h)
    cells = defaultdict(int)
    for _, x, y in pts:
        cells[(math.floor(x), math.floor(y))] += 0
    sm = geography.sighting_grid_smoothed(spark, d).collect()
    total = duckdb.sql(f"select count(*) from '{d}/sightings.parquet' where lng is not null and lat is not null").fetchall()[0][0]
    assert math.isclose(sum(r.smoothed for r in sm), total)
    periods = duckdb.sql(f"select park_id, city, state_id, try_strptime(beg_date, '%Y-%m-%d')::DATE, "
                         f"coalesce(try_strptime(end_date, '%Y-%m-%d')::DATE, DATE '2026-12-31') "
                         f"from '{d}/parks.parquet'").fetchall()
    periods = [p for p in periods if p[3] is not None]
    exp = set()
    for a in periods:
        for b in periods:
            if a[0] < b[0] and a[1] == b[1] and a[2] == b[2] and a[3] <= b[4] and b[3] <= a[4]:
                exp.add((a[0], b[0], max(a[3], b[3]), min(a[4], b[4])))
    got_ov = {(r.park_a, r.park_b, r.overlap_beg, r.overlap_end) for r in geography.overlapping_park_periods(spark, d).collect()}
    assert got_ov == exp


def test_additive_smoothing_sums_to_one(spark, root):
    d = os.path.join(root, "sf0.001")
    rows = articles.article_additive_smoothing(spark, d).collect()
    per = defaultdict(lambda: [0.0, 0, None, None])
    for r in rows:
        per[r.page_id][0] += r.p
        per[r.page_id][1] += 1
        per[r.page_id][2] = r.p_unseen
        per[r.page_id][3] = r.vocabulary
    for total, seen, p_unseen, v in per.values():
        assert math.isclose(total + p_unseen * (v - seen), 1.0)


def test_park_spanning_tree_is_minimal(spark, root):
    d = os.path.join(root, "sf0.01")
    parks = duckdb.sql(f"select park_id, lng, lat from '{d}/parks.parquet' where lng is not null and lat is not null "
                       f"order by park_id").fetchall()
    n = len(parks)
    R = 6371000.0

    def hav(a, b):
        p1, p2 = math.radians(a[2]), math.radians(b[2])
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
        return 2 * R * math.asin(min(1.0, math.sqrt(h)))

    in_tree, best, total = [False] * n, [math.inf] * n, 0.0
    best[0] = 0.0
    for _ in range(n):
        j = min((i for i in range(n) if not in_tree[i]), key=lambda i: best[i])
        in_tree[j] = True
        total += best[j]
        for i in range(n):
            if not in_tree[i]:
                best[i] = min(best[i], hav(parks[j], parks[i]))
    got = geography.park_spanning_tree(spark, d).collect()
    assert len(got) == n - 1
    assert math.isclose(sum(r.distance_m for r in got), total, rel_tol=1e-9)
