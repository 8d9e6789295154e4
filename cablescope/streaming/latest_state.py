"""Current-state table: the latest downstream sample per MAC domain.

Each micro-batch is reduced to one row per (hub, CMTS, MAC domain) and
merged with the previous version of the state table into a new version,
``state/version=<batch id>``. The merge is associative and commutative
(greatest time, largest value at that time, summed counts), so the result
does not depend on arrival order or batch split. A replayed batch rebuilds
its version from the version before it, so rerunning a batch changes
nothing; the streaming checkpoint resumes after the last committed batch.
The state holds one row per MAC domain, so rewriting it per batch costs
what the plant size costs, not what the sample history costs.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cablescope.schemas import DOWNSTREAM_GROUP
from cablescope.streaming.source import table_stream

STATE_SCHEMA = ("hub_id string, cmts_id string, cable_mac string, last_time timestamp_ntz, "
                "last_util double, samples bigint")


def summarize(samples: DataFrame) -> DataFrame:
    """Per MAC domain: newest time, largest utilization at that time, sample count."""
    newest = F.max(F.when(F.col("start_time").isNotNull(),
                          F.struct(F.col("start_time").alias("t"), F.col("scqam_utilization").alias("u"))))
    return samples.groupBy(*DOWNSTREAM_GROUP).agg(
        newest.alias("newest"), F.count(F.lit(1)).alias("samples")
    ).select(*DOWNSTREAM_GROUP, F.col("newest.t").alias("last_time"),
             F.col("newest.u").alias("last_util"), "samples")


def merge_state(state: DataFrame, update: DataFrame) -> DataFrame:
    """Upsert ``update`` into ``state`` (both one row per MAC domain).

    A union and one aggregation: the newest (time, value) pair wins, counts add.
    """
    rows = state.unionByName(update).select(
        *DOWNSTREAM_GROUP,
        F.when(F.col("last_time").isNotNull(), F.struct("last_time", "last_util")).alias("newest"),
        "samples")
    return rows.groupBy(*DOWNSTREAM_GROUP).agg(
        F.max("newest").alias("newest"), F.sum("samples").cast("bigint").alias("samples")
    ).select(*DOWNSTREAM_GROUP, F.col("newest.last_time").alias("last_time"),
             F.col("newest.last_util").alias("last_util"), "samples")


def _version(spark: SparkSession, out_dir: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/state/version={version}").select(
        "hub_id", "cmts_id", "cable_mac", "last_time", "last_util", "samples")


def read_state(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest committed state version (named by a one-row pointer table)."""
    try:
        latest = spark.read.parquet(f"{out_dir}/state_latest").collect()
    except AnalysisException:
        return spark.createDataFrame([], STATE_SCHEMA)
    return _version(spark, out_dir, int(latest[0][0]))


def _merge_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Version ``batch_id`` = version ``batch_id - 1`` merged with this batch.

    Batch ids are consecutive, so the previous version is read directly; a
    replayed batch rebuilds the same version from the same predecessor.
    """
    spark = batch.sparkSession
    previous = (_version(spark, out_dir, batch_id - 1) if batch_id > 0
                else spark.createDataFrame([], STATE_SCHEMA))
    merged = merge_state(previous, summarize(batch))
    merged.write.mode("overwrite").parquet(f"{out_dir}/state/version={batch_id}")
    spark.createDataFrame([(int(batch_id),)], "version bigint").write.mode("overwrite").parquet(
        f"{out_dir}/state_latest")


def run_latest_state(
    spark: SparkSession, tables_dir: str, out_dir: str, max_files_per_trigger: int | None = None,
    every: str | None = None,
):
    """Merge sample files into the state table.

    Without ``every``: every file available now, then return the state.
    With ``every``: keep merging on that processing-time trigger and return
    the running query (read the table with :func:`read_state`).
    """
    stream = table_stream(spark, tables_dir, "down_sg_util_facts", max_files_per_trigger)
    writer = (stream.writeStream.option("checkpointLocation", f"{out_dir}/checkpoint")
              .foreachBatch(lambda df, i: _merge_batch(df, i, out_dir)))
    if every:
        return writer.trigger(processingTime=every).start()
    writer.trigger(availableNow=True).start().awaitTermination()
    return read_state(spark, out_dir)
