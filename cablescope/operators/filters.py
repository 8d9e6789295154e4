"""Row filters and projections shared by the reports.

"Latest" snapshots are table-wide maxima written as scalar subqueries, so the
maximum is computed once (a tiny partial aggregation) and then pushed into the
Parquet scan of the same table as a runtime filter; no window over the whole
table and no join is needed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cablescope.functions.expressions import date_literal, ntz_literal

DayLike = str | dt.date
TimeLike = str | dt.datetime


def day_slice(df: DataFrame, first: DayLike, last: DayLike | None = None, col: str = "ptime") -> DataFrame:
    """Rows with ``col`` in [first, last] (one day when ``last`` is omitted)."""
    if last is None or str(last) == str(first):
        return df.where(F.col(col) == date_literal(first))
    return df.where(F.col(col).between(date_literal(first), date_literal(last)))


def date_range(df: DataFrame, start: DayLike, end: DayLike, col: str = "ptime") -> DataFrame:
    """``col`` between two dates, both ends included."""
    return df.where(F.col(col).between(date_literal(start), date_literal(end)))


def trailing_window(df: DataFrame, as_of: TimeLike, days: int = 7, col: str = "start_time") -> DataFrame:
    """``col`` in [as_of - days, as_of], both ends included."""
    end = ntz_literal(as_of)
    return df.where(F.col(col).between(end - F.expr(f"INTERVAL {int(days)} DAYS"), end))


def table_max(df: DataFrame, col: str) -> Column:
    """Scalar subquery: the table-wide maximum of ``col``."""
    return df.agg(F.max(col)).scalar()


def latest_snapshot(df: DataFrame, col: str) -> DataFrame:
    """Rows at the table-wide maximum of ``col``."""
    return df.where(F.col(col) == table_max(df, col))


def latest_window(df: DataFrame, minutes: int = 14, col: str = "start_time") -> DataFrame:
    """``col`` within ``minutes`` of the table-wide maximum, both ends included."""
    newest = table_max(df, col)
    return df.where(F.col(col).between(newest - F.expr(f"INTERVAL {int(minutes)} MINUTES"), newest))


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Whole-row distinct (project first so only the needed columns shuffle)."""
    return df.distinct()


def drop_rare_repeats(df: DataFrame, near: Sequence[str]) -> DataFrame:
    """Whole-row distinct for rows that hardly ever repeat; rows with the same ``near`` end in one partition.

    Rows are moved once and sorted where they meet, and a sort spills as it must.
    ``distinct`` would first keep all rows of each scan in memory. What follows
    can group by ``near`` without another move.
    """
    met = df.repartition(*near)
    copies = Window.partitionBy(*near, *[c for c in df.columns if c not in near]).orderBy(near[0])
    return met.withColumn("__copy", F.row_number().over(copies)).where("__copy = 1").drop("__copy")


def drop_unmapped(df: DataFrame, col: str = "fiber_node") -> DataFrame:
    return df.where(F.col(col).isNotNull())


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Per-column defaults for NULLs; opt-in, applied to published documents only."""
    return df.fillna(dict(defaults))
