"""Comparing a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["passengers", "unlabelled_passengers", "outcomes", "submissions", "manifest_lines"]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0) for x in row)


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def same_value(col: str, a, b) -> bool:
    if a is None or b is None:
        if isinstance(a, float) and math.isnan(a):
            a = None
        if isinstance(b, float) and math.isnan(b):
            b = None
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        tol = max(1e-9, 1e-7 * max(abs(a), abs(b)))
        return abs(a - b) <= tol
    return a == b


def assert_matches(spark_df, folder: str, sql: str, ordered: bool = False, skip: tuple[str, ...] = ()):
    cols, expected = duckdb_rows(folder, sql)
    got_cols = spark_df.columns
    assert [c.lower() for c in got_cols] == [c.lower() for c in cols], (got_cols, cols)
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    keep = [i for i, c in enumerate(cols) if c not in skip]
    g = [tuple(_norm(r[i]) for i in keep) for r in got]
    e = [tuple(_norm(r[i]) for i in keep) for r in expected]
    if not ordered:
        g, e = sorted(g, key=_sort_key), sorted(e, key=_sort_key)
    names = [cols[i] for i in keep]
    for rg, re_ in zip(g, e):
        for name, a, b in zip(names, rg, re_):
            assert same_value(name, a, b), (name, a, b, rg, re_)
