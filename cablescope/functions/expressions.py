"""Scalar column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Severity order used when a modem's readings disagree: the largest rank wins.
# Channel readings rank Critical > Warning > Good; the per-modem worst
# category across status-adjusted rows ranks Offline between Warning and Good.
CATEGORY_RANK = {"Good": 1, "Offline": 2, "Warning": 3, "Critical": 4}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """A ``NaN`` double becomes NULL; Spark orders NaN above every number."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def ntz_literal(value: str | dt.datetime | dt.date) -> Column:
    """A zone-less timestamp literal, independent of the session time zone."""
    if isinstance(value, (dt.datetime, dt.date)):
        value = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value.isoformat()
    return F.lit(str(value)).cast("timestamp_ntz")


def date_literal(value: str | dt.date) -> Column:
    return F.lit(str(value)).cast("date")


def hour_start(ts: str | Column) -> Column:
    """Clock hour of a zone-less timestamp, kept zone-less."""
    return F.to_date(_col(ts)).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(_col(ts)))


def week_start(ts: str | Column) -> Column:
    """Monday (as a date) of the calendar week holding ``ts``."""
    return F.trunc(F.to_date(_col(ts)), "week")


def iso_timestamp(ts: str | Column) -> Column:
    """Second-precision ISO text with a literal ``Z`` and no zone shift."""
    text = _col(ts).cast("timestamp_ntz").cast("string")
    return F.concat(F.translate(F.substring(text, 1, 19), " ", "T"), F.lit("Z"))


def group_label(*cols: str | Column) -> Column:
    """Space-joined key label; NULL when any part is NULL (unlike concat_ws)."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(" "))
        parts.append(_col(c).cast("string"))
    return F.concat(*parts)


def truncate_to_int(c: str | Column) -> Column:
    """Null-preserving truncation toward zero; unusable values become NULL."""
    return _col(c).try_cast("bigint")


def clip(c: str | Column, low: float, high: float) -> Column:
    """Clamp to [low, high]; NULL stays NULL."""
    c = _col(c)
    return F.when(c.isNull(), c).otherwise(F.least(F.greatest(c, F.lit(low)), F.lit(high)))


def exact_mean(c: str | Column) -> Column:
    """Mean of a double column that does not depend on row order or partitioning.

    The sum is exact (decimal), then divided as a double, so a truncated
    average cannot move across an integer because summation order changed.
    """
    d = _col(c).try_cast("decimal(38,10)")
    return (F.sum(d) / F.count(d)).cast("double")
