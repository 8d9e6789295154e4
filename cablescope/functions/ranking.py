"""Ranks over whole tables without one task that holds all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cablescope.session import stored


def ranked(df: DataFrame, order: Sequence[str | Column], name: str, by: Sequence[str] = ()) -> DataFrame:
    """``df`` with ``name`` = 1, 2, ... in the given order, anew for each value of ``by``.

    Rows are dealt to tasks by ranges of the order. Each task ranks its range
    and adds the number of rows in the ranges before. Input and ranges are
    stored, so ranges stay as they are when a task is repeated. ``order`` must
    tell all rows apart.
    """
    keys = [*by, *order]
    dealt = stored(df, "unranked").repartitionByRange(*keys).withColumn("__range", F.spark_partition_id())
    dealt = stored(dealt, "ranges")
    sizes = dealt.groupBy(*by, "__range").agg(F.count("*").alias("__n"))  # one row for each task
    before = F.sum("__n").over(Window.partitionBy(*by).orderBy("__range")) - F.col("__n")
    sizes = sizes.select(*[F.col(c).alias(f"__{c}") for c in by], F.col("__range").alias("__r"), before.alias("__before"))
    same = F.col("__range") == F.col("__r")
    for c in by:
        same = same & F.col(c).eqNullSafe(F.col(f"__{c}"))
    place = F.row_number().over(Window.partitionBy(*by, "__range").orderBy(*order))
    return dealt.join(sizes, same).withColumn(name, (place + F.col("__before")).cast("int")).select(*df.columns, name)
