"""Order-insensitive comparison of Spark results with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import math
import os
from datetime import date, datetime

import duckdb

TABLES = ["batting", "people", "games", "game_events", "parks", "sightings", "articles", "article_places",
          "pagecounts", "weblog_lines", "ip_blocks", "push_events", "documents", "labels", "embeddings"]


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.9g}")
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, (datetime, date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def normalized_rows(rows, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in rows), key=repr)


def spark_rows(df):
    return [r.asDict(recursive=False) for r in df.collect()]


def duck_rows(con, sql):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()], cols


def assert_same(spark_df, con, sql, float_tol=1e-6):
    ref, ref_cols = duck_rows(con, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in ref_cols], (spark_df.columns, ref_cols)
    cols = spark_df.columns
    got = normalized_rows(spark_rows(spark_df), cols)
    exp = normalized_rows([{c: r[rc] for c, rc in zip(cols, ref_cols)} for r in ref], cols)
    assert len(got) == len(exp), f"{len(got)} rows != {len(exp)} reference rows"
    for g, e in zip(got, exp):
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=float_tol, abs_tol=float_tol), (g, e)
            else:
                assert a == b, (g, e)
