"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import duckdb

TABLES = ("athletes", "landing", "activities", "sleep", "hrv", "body_metrics", "sync_log")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(v):
    """A comparable, hashable form of a value from either engine."""
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(sorted((k, canon(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, canon(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "is_integer") and not isinstance(v, (int, float)):  # Decimal
        return float(v)
    return v


def close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    return a == b


def _json_equal(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    try:
        return json.loads(a) == json.loads(b)
    except (TypeError, ValueError):
        return a == b


def assert_same(spark_df, con, sql: str, key: list[str] | None = None, tol: float = 1e-6,
                json_columns: tuple[str, ...] = ()):
    """Rows must match as multisets; floats within ``tol``; JSON columns compared parsed."""
    cols = spark_df.columns
    rel = con.sql(sql)
    assert [c for c in rel.columns] == cols, f"columns differ: {rel.columns} vs {cols}"
    left = [tuple(canon(r[c]) for c in cols) for r in spark_df.collect()]
    right = [tuple(canon(x) for x in r) for r in rel.fetchall()]
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    key_idx = [cols.index(k) for k in key] if key else [
        i for i, c in enumerate(cols) if c not in json_columns
    ]

    def sort_key(row):
        return tuple((x is None, repr(x) if not isinstance(x, (int, float)) else round(float(x), 3))
                     for x in (row[i] for i in key_idx))

    left.sort(key=sort_key)
    right.sort(key=sort_key)
    jidx = {cols.index(c) for c in json_columns}
    for a, b in zip(left, right):
        for i, (x, y) in enumerate(zip(a, b)):
            ok = _json_equal(x, y) if i in jidx else close(x, y, tol)
            assert ok, f"column {cols[i]} differs: spark {a} vs sql {b}"
