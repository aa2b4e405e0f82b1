"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duck_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for p in glob.glob(os.path.join(root, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(p)[:-8]} AS SELECT * FROM '{p}'")
    cur = con.execute(sql)
    return [c[0] for c in cur.description], cur.fetchall()


def norm(v, digits: int = 6):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v else "nan"
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def diff(spark_df, sql: str, root: str, show: int = 5) -> str | None:
    """None when equal as multisets (columns by position); else a short description."""
    got = Counter(tuple(norm(x) for x in r) for r in spark_df.collect())
    cols, rows = duck_rows(sql, root)
    want = Counter(tuple(norm(x) for x in r) for r in rows)
    if len(cols) != len(spark_df.columns):
        return f"columns differ: spark={spark_df.columns} duckdb={cols}"
    if got == want:
        return None
    return (f"spark {sum(got.values())} rows, duckdb {sum(want.values())} rows; "
            f"only spark: {list((got - want).elements())[:show]}; only duckdb: {list((want - got).elements())[:show]}")
