"""Compare a Spark result with a DuckDB query over the same tables."""

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "requests",
    "request_lines",
    "service_profiles",
    "status_weights",
    "region_weights",
    "synth_runs",
    "events",
    "service_objectives",
    "documents",
]


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if a == "NaN" or b == "NaN":
            return a == b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(folder: str, sql: str):
    con = duck(folder)
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same(df, folder: str, sql: str, ordered: bool = True):
    got = spark_rows(df)
    want = duck_rows(folder, sql)
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)}"
    if not ordered:
        got, want = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    for i, (g, w) in enumerate(zip(got, want)):
        assert len(g) == len(w), f"row {i}: width {len(g)} vs {len(w)}"
        for j, (a, b) in enumerate(zip(g, w)):
            assert _close(a, b), f"row {i} col {j}: spark {a!r} vs duckdb {b!r}\n{g}\n{w}"
