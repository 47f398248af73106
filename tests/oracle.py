"""Compare a Spark result with DuckDB over the same Parquet tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import Row

TABLES = ["page_views", "social_totals", "access_log", "airports", "airport_freq", "runways", "countries",
          "case_reports", "flight_risk", "death_counts", "death_totals", "vaccination_uptake"]


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, digits=6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, Row):
        v = v.asDict()
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        if v and isinstance(v[0], tuple) and not isinstance(v[0], Row) and len(v[0]) == 2 and not isinstance(v, tuple):
            return tuple(sorted((norm(k), norm(x)) for k, x in v))
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df):
    out = []
    for r in df.collect():
        out.append(tuple(norm(r[i]) for i in range(len(r))))
    return out


def duck_rows(con, sql):
    return [tuple(norm(x) for x in row) for row in con.execute(sql).fetchall()]


def assert_same(df, root, sql, ordered=False):
    got = spark_rows(df)
    con = duck(root)
    want = duck_rows(con, sql)
    cols = [d[0] for d in con.execute(sql).description]
    assert list(df.columns) == cols, (df.columns, cols)
    if ordered:
        assert got == want
    else:
        cg, cw = Counter(got), Counter(want)
        missing = list((cw - cg).elements())[:5]
        extra = list((cg - cw).elements())[:5]
        assert cg == cw, f"rows {len(got)} vs {len(want)}; missing {missing}; extra {extra}"
