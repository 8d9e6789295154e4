"""Intervals in which something was observed, over the times at which its owner was seen at all."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cablescope.functions.joins import join_null_safe


def runs(observed: DataFrame, owner: Sequence[str], item: Sequence[str], time: str) -> DataFrame:
    """``(owner, item, first, last, times, next)``: maximal runs of an owner's successive times with an item.

    Times at which the owner has no row at all don't break a run. ``times``
    lists the times of the run, so ``observations`` can undo this; ``next`` is the
    owner's first time after the run, NULL if it reaches the owner's latest.
    """
    seen = observed.select(*owner, *item, time).where(F.col(time).isNotNull()).distinct()
    own = Window.partitionBy(*owner).orderBy(time)
    ticks = (seen.select(*owner, time).distinct()
             .withColumn("number", F.row_number().over(own)).withColumn("after", F.lead(time).over(own)))
    placed = join_null_safe(seen, ticks, [*owner, time], "inner")
    run = F.col("number") - F.row_number().over(Window.partitionBy(*owner, *item).orderBy("number"))
    return placed.withColumn("run", run).groupBy(*owner, *item, "run").agg(
        F.min(time).alias("first"), F.max(time).alias("last"), F.sort_array(F.collect_list(time)).alias("times"),
        F.max_by("after", "number").alias("next")).drop("run")


def observations(history: DataFrame, time: str) -> DataFrame:
    """The rows that ``runs`` was given."""
    return history.withColumn(time, F.explode("times")).drop("first", "last", "times", "next")
