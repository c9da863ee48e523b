"""Comparing a Spark result with rows stated another way (DuckDB SQL, brute force).

Rows are compared as multisets after normalising types: timestamps become UTC
ISO text, floats are rounded, arrays become tuples.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

from pyspark.sql import DataFrame


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    try:
        import numpy as np
        if isinstance(v, np.ndarray):
            return tuple(_norm(x, digits) for x in v.tolist())
        if isinstance(v, np.generic):
            return _norm(v.item(), digits)
    except ImportError:
        pass
    return v


def spark_rows(df: DataFrame, digits: int = 6) -> Counter:
    """The rows of ``df`` as a multiset of normalised tuples (collects: small results only)."""
    return Counter(tuple(_norm(x, digits) for x in r) for r in df.collect())


def duckdb_rows(con, sql: str, digits: int = 6) -> tuple[list[str], Counter]:
    """Column names and rows of a DuckDB query as a multiset of normalised tuples."""
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, Counter(tuple(_norm(x, digits) for x in r) for r in cur.fetchall())


def register_views(con, tables_dir: str, names) -> None:
    """Expose ``<tables_dir>/<name>.parquet`` as DuckDB views named ``name``."""
    con.execute("SET TimeZone = 'UTC'")
    for name in names:
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")


def diff(left: Counter, right: Counter, limit: int = 5) -> str:
    """A short description of the rows only one side has."""
    only_l = list((left - right).elements())[:limit]
    only_r = list((right - left).elements())[:limit]
    return f"only left ({sum((left - right).values())}): {only_l}\nonly right ({sum((right - left).values())}): {only_r}"
