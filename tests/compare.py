"""Compare a Spark result with SQL run by DuckDB over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck(root: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.6g}") + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-5, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-5, abs_tol=1e-9)
    return a == b


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, 0, ""))
        elif isinstance(v, bool):
            out.append((1, int(v), ""))
        elif isinstance(v, int):
            out.append((1, v, ""))
        elif isinstance(v, float):
            out.append((1, float(f"{v:.4g}"), ""))
        else:
            out.append((2, 0, repr(v)))
    return tuple(out)


def assert_same(spark_df, root: str, sql: str) -> None:
    cols, drows = duck(root, sql)
    srows = [tuple(r) for r in spark_df.collect()]
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    a = sorted([tuple(_norm(v) for v in r) for r in srows], key=_key)
    b = sorted([tuple(_norm(v) for v in r) for r in drows], key=_key)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not all(_close(p, q) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
