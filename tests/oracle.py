"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duckdb_rows(sql: str, tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True), digits)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def normalized(rows, cols, digits=6):
    out = []
    for r in rows:
        vals = [r[c] for c in cols] if hasattr(r, "asDict") else list(r)
        out.append(tuple(_norm(v, digits) for v in vals))
    return sorted(out, key=repr)


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _sorted_rows(rows, cols):
    coarse = [repr(r) for r in _each(rows, cols, 6)]
    fine = _each(rows, cols, 17)
    return [f for _, f in sorted(zip(coarse, fine), key=lambda x: x[0])]


def _each(rows, cols, digits):
    out = []
    for r in rows:
        vals = [r[c] for c in cols] if hasattr(r, "asDict") else list(r)
        out.append(tuple(_norm(v, digits) for v in vals))
    return out


def assert_same(df, sql, tables_dir):
    """Same columns and the same multiset of rows (floats to 1e-9 relative)."""
    cols, expected = duckdb_rows(sql, tables_dir)
    assert list(df.columns) == cols, (df.columns, cols)
    got_rows = df.collect()
    # Sort both sides on a coarse key, then compare exactly (floats loosely).
    got = _sorted_rows(got_rows, cols)
    exp = _sorted_rows(expected, cols)
    assert len(got) == len(exp), (len(got), len(exp))
    mism = [(g, e) for g, e in zip(got, exp) if not _close(g, e)]
    assert not mism, mism[:5]
    return len(got)
