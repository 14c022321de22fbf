"""Compare a Spark result with the same question asked of DuckDB."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ("trip_entities", "health_indicators", "people", "documents", "country_summary",
          "country_series_definition", "series_summary", "series_times")


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return ("nan",)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((3, 0.0) if math.isnan(v) else (1, float(f"{v:.9g}")))
        elif isinstance(v, int):
            out.append((1, v))
        else:
            out.append((2, str(v)))
    return out


def same_value(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, datetime.datetime) and isinstance(b, datetime.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_same(df, sql: str, folder: str, ordered: bool = False, check_columns: bool = True,
                rel: float = 1e-9) -> int:
    """Assert the Spark frame ``df`` holds the rows DuckDB returns for ``sql``."""
    cols, expected = duck_rows(sql, folder)
    got = [tuple(r) for r in df.collect()]
    if check_columns:
        assert df.columns == cols, (df.columns, cols)
    assert len(got) == len(expected), (len(got), len(expected))
    if not ordered:
        got = sorted(got, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for g, e in zip(got, expected):
        assert len(g) == len(e)
        for a, b in zip(g, e):
            assert same_value(a, b, rel=rel), (g, e)
    return len(got)
