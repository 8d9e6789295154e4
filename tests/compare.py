"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from cablescope.schemas import TABLES


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _sort_key(row: tuple) -> tuple:
    return tuple((v is None, str(round(v, 3) if isinstance(v, float) else v)) for v in row)


def diff(spark_df, con, sql: str) -> str | None:
    """None when equal as multisets of rows (floats within 1e-9 relative), else a description."""
    s_cols, s_rows = rows_of_spark(spark_df)
    d_cols, d_rows = rows_of_sql(con, sql)
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return f"columns differ: {s_cols} vs {d_cols}"
    a = sorted((tuple(_norm(v, 12) for v in r) for r in s_rows), key=_sort_key)
    b = sorted((tuple(_norm(v, 12) for v in r) for r in d_rows), key=_sort_key)
    if len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)):
        return None
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y)][:3]
    return f"{len(a)} spark rows vs {len(b)} sql rows; first differences (spark, sql): {bad}"
