"""Comparing a Spark result with a DuckDB reference as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = [
    "responses", "role_lines", "prose_lines", "count_lines", "matrix_a", "matrix_b",
    "survey_csv", "matrix_lines", "product_lines", "exchange_rates",
]


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.collect()]


def rows_of_duck(con, query, columns):
    res = con.execute(query)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in res.fetchall()]


def _sortable(row):
    out = []
    for x in row:
        if x is None:
            out.append((0, ""))
        elif isinstance(x, (int, float)):
            out.append((1, float(x), ""))
        else:
            out.append((2, str(x)))
    return out


def assert_same_rows(spark_rows, duck_rows, rel=1e-9, abs_tol=1e-9, label=""):
    assert len(spark_rows) == len(duck_rows), f"{label}: {len(spark_rows)} rows vs {len(duck_rows)} expected"
    a = sorted(spark_rows, key=_sortable)
    b = sorted(duck_rows, key=_sortable)
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y, rel, abs_tol)]
    assert not bad, f"{label}: {len(bad)} differing rows, first: {bad[:3]}"
