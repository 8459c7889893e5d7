"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb


def duck(root: str, tables: list[str] | None = None) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in sorted(os.listdir(root)):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            if tables is None or name in tables:
                con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(root, f)}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        r = round(v, digits) if abs(v) < 1e3 else float(f"{v:.{digits + 2}g}")
        return 0.0 if r == 0 else r
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of_spark(df, columns, digits):
    return [tuple(_norm(r[c], digits) for c in columns) for r in df.select(*columns).collect()]


def rows_of_duck(con, sql, columns, digits):
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(row[i], digits) for i in idx) for row in rel.fetchall()]


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(_norm(v, 3) if isinstance(v, float) else v)) for v in row)


def assert_same_rows(df, con, sql, digits: int = 6, columns: list[str] | None = None) -> None:
    """Same multiset of rows; doubles compared with a relative tolerance of 1e-7."""
    columns = columns or df.columns
    got_rows = rows_of_spark(df, columns, 12)
    want_rows = rows_of_duck(con, sql, columns, 12)
    assert len(got_rows) == len(want_rows), f"{len(got_rows)} rows, expected {len(want_rows)}"
    if all(_close(a, b) for a, b in zip(sorted(got_rows, key=_sort_key), sorted(want_rows, key=_sort_key))):
        return
    got = Counter(tuple(_norm(v, digits) for v in r) for r in got_rows)
    want = Counter(tuple(_norm(v, digits) for v in r) for r in want_rows)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}")
