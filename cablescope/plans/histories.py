"""Histories of intervals, kept up to date as new and late observations arrive.

A history is stored in buckets by owner. An update works out anew only the
owners that have an observation the history lacks, and rewrites only their
buckets. Each bucket holds all that its owners need, so an update that was
stopped between two buckets is completed by running it again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cablescope.functions.joins import anti_join_null_safe, semi_join_null_safe
from cablescope.operators.intervals import observations, runs
from cablescope.session import stored


def merge_history(
    observed: DataFrame, folder: str, owner: Sequence[str], item: Sequence[str], time: str, buckets: int = 64,
) -> DataFrame:
    """Add the rows of ``observed`` to the history in ``folder`` and return it as ``operators.intervals.runs`` would.

    Rows may come in any order and again; the result is that of all rows at once.
    """
    spark, columns = observed.sparkSession, [*owner, *item, time]
    observed = stored(observed.select(*columns).where(F.col(time).isNotNull()).distinct(), "observed")
    schema = runs(observed, owner, item, time).withColumn("bucket", F.lit(0)).schema

    def bucketed(rows: DataFrame) -> DataFrame:
        return rows.withColumn("bucket", F.pmod(F.xxhash64(*owner), F.lit(buckets)).cast("int"))

    def read() -> DataFrame:
        return spark.read.schema(schema).parquet(folder)

    try:
        spark.read.parquet(folder)
    except AnalysisException:
        updated = runs(observed, owner, item, time)
    else:
        first, last = observed.agg(F.min(time), F.max(time)).first()
        near = read().where((F.col("last") >= F.lit(first)) & (F.col("first") <= F.lit(last)))
        new = stored(anti_join_null_safe(bucketed(observed), observations(near.drop("bucket"), time), columns), "new-observations")
        touched = [r[0] for r in new.select("bucket").distinct().collect()]
        if not touched:
            return read().drop("bucket")
        old, owners = read().where(F.col("bucket").isin(touched)).drop("bucket"), new.select(*owner).distinct()
        again = observations(semi_join_null_safe(old, owners, owner), time).unionByName(new.drop("bucket"))
        updated = runs(again, owner, item, time).unionByName(anti_join_null_safe(old, owners, owner))
    updated = stored(updated, "updated-history")  # the write must not replace what it reads
    (bucketed(updated).hint("rebalance", F.col("bucket")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(folder))
    return read().drop("bucket")
