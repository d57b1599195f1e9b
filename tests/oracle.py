"""Compare a Spark result with the same result stated in DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

from storecast.sources.schemas import TABLES

_CONNECTIONS: dict[str, duckdb.DuckDBPyConnection] = {}


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per raw table under ``root``."""
    if root not in _CONNECTIONS:
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = os.path.join(root, f"{name}.parquet")
            if os.path.exists(path):
                con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        _CONNECTIONS[root] = con
    return _CONNECTIONS[root]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(records, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def _sort_key(row):
    return tuple((x is None, "" if x is None else (str(type(x)), x)) for x in row)


def _close(a, b, rel, abs_tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) \
            and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_matches(df, sql: str, root: str, key=None, rel: float = 1e-9,
                   abs_tol: float = 1e-9, columns=None):
    """Assert the Spark DataFrame ``df`` holds the rows of ``sql`` over ``root``."""
    columns = columns or df.columns
    spark_rows = _rows([r.asDict() for r in df.collect()], columns)
    res = duck(root).execute(sql)
    names = [d[0] for d in res.description]
    duck_rows = _rows([dict(zip(names, r)) for r in res.fetchall()], columns)
    assert len(spark_rows) == len(duck_rows), (len(spark_rows), len(duck_rows))
    if key:
        idx = [columns.index(k) for k in key]
        ks = [tuple(r[i] for i in idx) for r in spark_rows]
        assert len(set(ks)) == len(ks), "key is not unique in the Spark result"
        def order(r):
            return _sort_key(tuple(r[i] for i in idx))
    else:
        order = _sort_key
    spark_rows.sort(key=order)
    duck_rows.sort(key=order)
    for s, d in zip(spark_rows, duck_rows):
        for c, a, b in zip(columns, s, d):
            assert _close(a, b, rel, abs_tol), f"column {c}: spark={a!r} duckdb={b!r}\n{s}\n{d}"
