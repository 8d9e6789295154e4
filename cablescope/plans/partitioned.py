"""Write a report one partition per period, redoing only missing periods.

Missing periods are computed in groups, each by one plan and one job with
dynamic partition overwrite. A run that is stopped keeps the groups it has
finished; the next run computes only the periods that are still missing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def existing_partitions(spark: SparkSession, out_dir: str, column: str) -> set[str]:
    """Partition values already written under ``out_dir`` (one per period)."""
    try:
        done = spark.read.parquet(out_dir).select(column).distinct().collect()
    except AnalysisException:
        return set()
    return {str(r[0]) for r in done}


def write_by_period(
    spark: SparkSession,
    build: Callable[[Sequence[str]], DataFrame],
    periods: Sequence[str],
    column: str,
    out_dir: str,
    at_once: int = 14,
) -> DataFrame:
    """Compute the periods not yet under ``out_dir``, ``at_once`` in a job, write them, read all back.

    ``build(periods)`` returns rows for the given period values with
    ``column`` holding the period value; its schema is the result schema.
    """
    wanted = [str(p) for p in periods]
    done = existing_partitions(spark, out_dir, column)
    missing = [p for p in wanted if p not in done]
    schema = None
    for k in range(0, len(missing), at_once):
        built = build(missing[k:k + at_once])
        schema = built.schema
        # One task writes a period unless it is large, so periods hold few files.
        (built.hint("rebalance", F.col(column)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(column).parquet(out_dir))
    schema = schema or build(wanted[:1]).schema
    try:
        stored = spark.read.parquet(out_dir)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    ptype = schema[column].dataType
    values = [F.lit(p).cast(ptype) for p in wanted]
    stored = stored.withColumn(column, F.col(column).cast(ptype)).where(F.col(column).isin(*values))
    return stored.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
