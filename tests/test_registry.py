"""Career, identity, route and area jobs against plain Python on the same rows, odd rows included."""

from collections import Counter
from datetime import date

import pytest

from tessera.plans import geography, registry, weblogs


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, root):
    return f"{root}/{request.param}"


def table(spark, folder, name):
    return [r.asDict(recursive=True) for r in spark.read.parquet(f"{folder}/{name}.parquet").collect()]


def valid(text):
    try:
        return date.fromisoformat(text).isoformat() if text and len(text) == 10 else None
    except ValueError:
        return None


def test_identity_groups_are_the_connected_records(spark, folder):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    def add(kind, key, player, registry_id=None, first=None, last=None, born=None):
        records.append(f"{kind}:{key}")
        first, last = (first or "").strip().lower(), (last or "").strip().lower()
        ids = [("p", player), ("r", registry_id), ("n", (first, last, born) if first and last and born else None)]
        for known in ids:
            if known[1] is not None:
                parent[find(known)] = find(records[-1])

    records = []
    for r in table(spark, folder, "people"):
        parts = [r[c] for c in ("birth_year", "birth_month", "birth_day")]
        add("biography", r["player_id"], r["player_id"], None, r["name_first"], r["name_last"],
            None if None in parts else valid("%04d-%02d-%02d" % tuple(parts)))
    for p in {r["player_id"] for r in table(spark, folder, "batting")} - {None}:
        add("batting", p, p)
    for r in table(spark, folder, "roster_records"):
        add("roster", r["record_id"], r["player_id"], r["registry_id"], r["name_first"], r["name_last"], valid(r["birth_date"]))
    groups = {}
    for r in records:
        groups.setdefault(find(r), []).append(r)
    expected = sorted((r, min(g), len(g)) for g in groups.values() for r in g)
    got = registry.player_identity_groups(spark, folder).collect()
    assert sorted((f"{r.record_type}:{r.record_key}", r.group_id, r.group_size) for r in got) == expected


def test_corrections_come_from_the_newest_record(spark, folder):
    newest = {}
    for r in table(spark, folder, "roster_records"):
        if r["player_id"] is not None and valid(r["birth_date"]):
            key = (r["recorded_on"] or "", r["record_id"])
            newest[r["player_id"]] = max(newest.get(r["player_id"], (("", -1), "")), (key, r["birth_date"]))
    expected = []
    for r in table(spark, folder, "people"):
        old = (r["birth_year"], r["birth_month"], r["birth_day"])
        new = tuple(map(int, newest[r["player_id"]][1].split("-"))) if r["player_id"] in newest else old
        expected.append((r["player_id"], *new, new != old))
    assert Counter(map(tuple, registry.corrected_biographies(spark, folder).collect())) == Counter(expected)


def test_shuffles_hold_every_player_once(spark, folder):
    ids = sorted(str(r["player_id"]) for r in table(spark, folder, "people"))
    rows = registry.people_shuffles(spark, folder).collect()
    orders = [[str(r.player_id) for r in sorted((r for r in rows if r.shuffle == s), key=lambda r: r.pos)] for s in (1, 2, 3)]
    assert [sorted(o) for o in orders] == [ids] * 3 and orders[0] != orders[1] != orders[2]
    assert sorted(r.pos for r in rows if r.shuffle == 2) == list(range(1, len(ids) + 1))


def test_award_points_at_their_limits(spark, tmp_path):
    zero = dict.fromkeys(["age", "PA", "HBP", "SH", "BB", "h1B", "h3B"], 0)
    seasons = [dict(zero, player_id="a", year_id=2000, team_id="T", lg_id="AL", G=100, AB=500, H=200, h2B=45, HR=40, R=99, RBI=100),
               dict(zero, player_id="a", year_id=2001, team_id="T", lg_id="AL", G=99, AB=10, H=9, h2B=0, HR=0, R=0, RBI=0)]
    spark.createDataFrame(seasons).write.parquet(str(tmp_path / "batting.parquet"))
    # .400 exactly is not over .400: 5 for the average, then hits 5, doubles 2, home runs 4, runs batted in 3
    assert tuple(registry.hall_of_fame_points(spark, str(tmp_path)).first()) == ("a", 19.0, 24.0, 43.0)
    assert registry.hits_histogram_by_period(spark, str(tmp_path)).count() == 0


def test_histogram_line_shows_its_bins(spark, folder):
    for r in registry.hits_histogram_by_period(spark, folder).collect():
        assert sum(b.n for b in r.histogram) == r.n_seasons
        assert r.report == "  ".join(f"{b.H_bin:3d}: {(200 * b.n + r.n_seasons) // (2 * r.n_seasons):4d}" for b in r.histogram if b.H_bin >= 90)


def test_route_ends_at_the_distance_of_the_season(spark, root):
    folder = f"{root}/sf0.01"
    legs = geography.team_route_profile(spark, folder).collect()
    ends = {}
    for r in sorted(legs, key=lambda r: r.leg_no):
        ends[r.team_id, r.year_id] = (r.leg_no, r.offset_m)
        assert -180 <= r.mid_lng < 180
    totals = {(r.team_id, r.year_id): (r.n_legs, r.total_km) for r in geography.team_travel_distance(spark, folder).collect() if r.n_legs}
    assert totals.keys() == ends.keys()
    assert all(totals[k][0] == n and totals[k][1] * 1000 == pytest.approx(m) for k, (n, m) in ends.items())


def test_points_on_borders_are_inside_and_holes_outside(spark):
    def ring(*corners):
        return [{"lng": float(x), "lat": float(y)} for x, y in corners]

    square, hole = ring((0, 0), (4, 0), (4, 4), (0, 4), (0, 0)), ring((1, 1), (1, 3), (3, 3), (3, 1))
    kind = "area_id long, rings array<array<struct<lng: double, lat: double>>>"
    areas = geography.area_edges(spark.createDataFrame([(1, [square, hole]), (2, None), (3, [ring((0, 0), (4, 4), (0, 0))])], kind))
    points = [(0.5, 0.5), (2.0, 2.0), (1.0, 2.0), (4.0, 4.0), (4.0, 2.5), (4.01, 2.5), (-0.1, 0.0), (3.5, 1.0)]
    found = geography.points_in_areas(spark.createDataFrame(points, "lng double, lat double"), areas).collect()
    assert {tuple(r) for r in found} == {(1, *points[i]) for i in (0, 2, 3, 4, 7)} and len(found) == 5


def test_smoothing_keeps_the_total(spark, folder):
    cells = geography.smooth_sighting_grid(spark, folder).collect()
    assert sum(r.smoothed for r in cells) == sum(r.n_sightings for r in cells) > 0


def test_hulls_start_west_and_turn_left(spark, folder):
    for r in geography.convex_hull_by_state(spark, folder).collect():
        hull = [(p.lng, p.lat) for p in r.hull]
        assert hull[0] == min(hull) and len(hull) == r.n_corners
        turns = [(hull[i - 1], hull[i], hull[(i + 1) % len(hull)]) for i in range(len(hull))] if len(hull) > 2 else []
        assert all((b[0] - a[0]) * (c[1] - a[1]) > (b[1] - a[1]) * (c[0] - a[0]) for a, b, c in turns)


def test_visitors_who_never_reached_the_checkout(spark, folder):
    views, pages, last, bought = Counter(), {}, {}, set()
    requests = weblogs.requests(spark, folder).withColumn("kind", weblogs.page_type(weblogs.F.col("uri_str"))).filter("uri_str is not null")
    for r in requests.collect():
        path = r.uri_str.split("?")[0]
        if path == "/checkout":
            bought.add(r.ip_address)
        if r.kind == "page":
            views[r.ip_address] += 1
            pages.setdefault(r.ip_address, set()).add(path)
            last[r.ip_address] = max(last.get(r.ip_address, r.requested_at), r.requested_at)
    expected = sorted((v, n, len(pages[v]), last[v]) for v, n in views.items() if n >= 3 and v not in bought)
    assert sorted(map(tuple, weblogs.visitors_without_checkout(spark, folder).collect())) == expected
