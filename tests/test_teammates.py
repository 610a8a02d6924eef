"""Components of the teammate graph."""

from tessera.plans import baseball


def test_teammate_components_link_each_player_once_per_roster(spark, tmp_path, monkeypatch):
    rows = [("t1", 2000, f"p{i:03}") for i in range(60)] + [("t2", 2001, "p059"), ("t2", 2001, "q"), ("t3", 2001, "r")]
    spark.createDataFrame(rows, "team_id string, year_id int, player_id string").write.parquet(f"{tmp_path}/batting.parquet")
    seen, components = [], baseball.graph.connected_components
    monkeypatch.setattr(baseball.graph, "connected_components", lambda nodes, links, node: seen.append(links.count()) or components(nodes, links, node))
    monkeypatch.setattr(baseball, "_batting", lambda spark, base: spark.read.parquet(f"{base}/batting.parquet"))
    got = {r.player_id: (r.component, r.component_size) for r in baseball.teammate_components(spark, str(tmp_path)).collect()}
    assert got == {**{f"p{i:03}": ("p000", 61) for i in range(60)}, "q": ("p000", 61), "r": ("r", 1)}
    assert seen == [60]
