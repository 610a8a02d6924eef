"""Checked readings, temperature tiles, final hours and search phrases against plain Python."""

import json
import math
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tessera.operators import spatial
from tessera.plans import weather, weblogs
from tessera.streaming import final_windows


def metres(a, b):
    (x1, y1), (x2, y2) = ((math.radians(v) for v in p) for p in (a, b))
    h = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(h)))


@pytest.fixture(scope="module")
def readings(spark, root):
    return weather.station_readings(spark, f"{root}/odd").collect()


def test_readings_beside_their_witness(spark, root, readings):
    got = {(r.file_name, r.line_no): r for r in weather.station_readings_checked(spark, f"{root}/odd").collect()}
    assert len(got) == len(readings)
    whole = [r for r in readings if None not in (r.lat, r.lng, r.temp_c, r.wind_ms)]
    seen = 0
    for r in readings:
        near = [] if None in (r.lat, r.lng) else [
            (round(metres((r.lng, r.lat), (w.lng, w.lat)), 3), abs(w.observed_at - r.observed_at), w.observed_at, w.station_id, w.file_name, w.line_no, w)
            for w in whole if w.station_id != r.station_id and abs(w.observed_at - r.observed_at) <= timedelta(hours=1)]
        row = got[r.file_name, r.line_no]
        if not near:
            assert (row.witness_id, row.distance_m, row.temp_c, row.wind_ms, row.temp_pct) == (None, None, r.temp_c, r.wind_ms, None)
            continue
        distance, *_, w = min(near)
        seen += 1
        assert (row.witness_id, row.witness_temp_c, row.witness_wind_ms) == (w.station_id, w.temp_c, w.wind_ms) and row.distance_m == pytest.approx(distance, abs=0.01)
        assert row.temp_c == (w.temp_c if r.temp_c is None else r.temp_c)
        assert row.temp_pct == (None if r.temp_c is None or w.temp_c == 0 else pytest.approx(100 * (r.temp_c - w.temp_c) / abs(w.temp_c)))
    assert seen > 100


def test_tiles_of_each_hour(spark, root, readings):
    got = defaultdict(dict)
    for r in weather.hourly_temperature_tiles(spark, f"{root}/odd").collect():
        assert r.zoom == len(r.quadkey)
        got[r.hour][r.quadkey] = (r.temp_c, r.min_temp_c, r.max_temp_c)
    hours = defaultdict(lambda: defaultdict(list))
    for r in readings:
        if None not in (r.lat, r.lng, r.temp_c):
            hours[r.observed_at.replace(minute=0)][r.lng, r.lat].append(r.temp_c)
    assert got.keys() == hours.keys() and all(sum(4.0 ** -len(q) for q in tiles) == 1 for tiles in got.values())

    def merged(key, sites):
        """Tiles below ``key`` as {quadkey: values of its finest tiles}."""
        if len(key) == 5:
            x, y = (sum((int(d) >> bit & 1) << 4 - i for i, d in enumerate(key)) for bit in (0, 1))
            middle = (x + 0.5) / 32 * 360 - 180, math.degrees(math.atan(math.sinh(math.pi * (1 - (y + 0.5) / 16))))
            site = min(sites, key=lambda s: (round(metres(middle, s), 2), s))
            return {key: [sum(sites[site]) / len(sites[site])]}
        below = {k: v for d in "0123" for k, v in merged(key + d, sites).items()}
        values = [v for part in below.values() for v in part]
        return {key: values} if len(below) == 4 and all(len(k) == len(key) + 1 for k in below) and max(values) - min(values) <= 2 + 1e-9 else below

    for hour in sorted(hours)[::40]:
        want = {k: (sum(v) / len(v), min(v), max(v)) for k, v in merged("", hours[hour]).items()}
        assert got[hour].keys() == want.keys() and all(got[hour][k] == pytest.approx(want[k]) for k in want)


def event(number, hour, minute=0, actor="a"):
    return json.dumps({"id": str(number), "type": "WatchEvent", "created_at": f"2026-03-01T{hour:02}:{minute:02}:00Z", "actor": {"login": actor}})


def test_hours_are_published_once(spark, tmp_path):
    # made-up activity: copies, an event that comes late, a file without an hour, and a broken line
    files = {"a-2026-03-01-00": [event(1, 0), event(2, 0, 5, "b"), event(1, 0)], "a-2026-03-01-01": [event(3, 0, 59, None), event(4, 1)],
             "a-2026-03-01-02": [event(5, 0), event(6, 2), event(2, 0, 5, "b")], "nameless": [event(7, 2)], "a-2026-03-01-04": ["{broken"], "a-2026-03-01-05": [event(8, 5)]}
    run = lambda: final_windows.final_windows(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "check"))
    at = lambda hour: datetime(2026, 3, 1, hour)
    published = []
    for part in (["a-2026-03-01-00"], ["a-2026-03-01-01"], ["a-2026-03-01-02", "nameless"], [], ["a-2026-03-01-04", "a-2026-03-01-05"]):
        rows = [(f, i, line) for f in part for i, line in enumerate(files[f])]
        if rows:
            spark.createDataFrame(rows, "file_name string, line_no long, line string").coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        published.append(sorted(tuple(r) for r in run().collect()))
    first = [(at(0), 3, 2)]
    assert published == [[], [], first, first, [*first, (at(1), 1, 1), (at(2), 1, 1)]]
    assert sorted(r.event_id for r in final_windows.late_events(spark, str(tmp_path / "out")).collect()) == [2, 5, 7]


def test_given_activity(spark, root):
    got = {r.window_start: (r.n_events, r.n_actors) for r in final_windows.final_hourly_activity(spark, f"{root}/sf0.001").collect()}
    events, last = defaultdict(set), None
    for r in spark.read.parquet(f"{root}/sf0.001/push_events.parquet").collect():
        arrived = datetime.strptime(r.file_name[-18:-5], "%Y-%m-%d-%H")
        last = max(last or arrived, arrived)
        try:
            e = json.loads(r.line)
            hour = datetime.strptime(e["created_at"], "%Y-%m-%dT%H:%M:%SZ").replace(minute=0, second=0)
        except (ValueError, KeyError):
            continue
        if arrived < hour + timedelta(hours=2):
            events[hour].add((e["id"], (e.get("actor") or {}).get("login")))
    want = {h: (len({i for i, _ in own}), len({a for _, a in own} - {None})) for h, own in events.items() if last >= h + timedelta(hours=2)}
    assert got == want and len(want) > 10


def test_phrases_that_lead_to_the_checkout(spark, root):
    carried, bought = defaultdict(set), defaultdict(set)
    trails = defaultdict(list)
    phrase = weblogs.search_phrase(weblogs.F.col("referer")).alias("phrase")
    for r in weblogs.visit_rows(spark, f"{root}/sf0.001", keep=[phrase]).collect():
        trails[r.ip_address, r.visit_start].append((r.requested_at, r.path, r.log_file, r.line_no, r.phrase))
    for visit, steps in trails.items():
        steps.sort(key=lambda s: s[:4])
        for i, step in enumerate(steps):
            if step[4]:
                carried[step[4]].add(visit)
                if any(s[1] == "/checkout" for s in steps[i:]):
                    bought[step[4]].add(visit)
    got = {r.phrase: tuple(r)[1:] for r in weblogs.search_phrase_conversions(spark, f"{root}/sf0.001").collect()}
    assert got == {p: (len(v), len(bought[p]), len(bought[p]) / len(v)) for p, v in carried.items()} and got


def test_closest_event_search_meets_few_events_of_a_dense_region(spark, monkeypatch):
    met, join = [], spatial.distance_join

    def counted(*args, **kwargs):
        pairs = join(*args, **kwargs)
        met.append(pairs.count())
        return pairs

    monkeypatch.setattr(spatial, "distance_join", counted)
    sites = spark.range(400).select("id", (F.col("id") % 20 / 2).alias("lng"), (F.floor(F.col("id") / 20) / 2).alias("lat"),
                                    F.lit("2026-03-01 00:10:00").cast("timestamp_ntz").alias("at"))
    events = sites.toDF("other", "s_lng", "s_lat", "s_at")
    assert spatial.nearest_in_time(sites, events, "id", "at", "s_at", 3600, ["other"], F.col("id") != F.col("other")).count() == 400
    assert sum(met) < 400 * 20
