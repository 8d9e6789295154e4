"""Streaming hourly peaks per upstream service group, and threshold alerts.

A watermarked tumbling-window aggregation in append mode: Spark's state
store keeps each open group-hour and emits it exactly once, when the
watermark (newest sample minus ``lateness``) passes the end of the hour.
Rows arriving after their hour was emitted are dropped.

Each micro-batch writes its finalized hours to ``peaks/batch=<id>`` and the
ones above the threshold to ``alerts/batch=<id>``, both with overwrite, so a
batch replayed after a restart rewrites its own folders and nothing is
emitted twice.

Samples without a time belong to no hour. A second query on the same stream,
with a checkpoint of its own, keeps them in ``untimed/batch=<id>``.

A bounded run can close its input: the hours still open when the input is
exhausted are then final too and are written once, as batch ``closed``.
Close only when no more samples will arrive for those hours.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cablescope.functions.joins import anti_join_null_safe
from cablescope.operators.utilization import hourly_peaks
from cablescope.schemas import UPSTREAM_GROUP
from cablescope.sources.tables import read_table
from cablescope.streaming.source import event_time, table_stream

PEAK_COLUMNS = (*UPSTREAM_GROUP, "hour_start", "peak_util")
CLOSED_BATCH = "closed"


def hourly_peak_stream(samples: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Finalized hourly peaks of a sample stream (append mode)."""
    rows = samples.withColumn("event_time", event_time()).withWatermark("event_time", lateness)
    peaks = rows.groupBy(*UPSTREAM_GROUP, F.window("event_time", "1 hour").alias("hour")).agg(
        F.max("scqam_utilization").alias("peak_util"))
    return peaks.select(*UPSTREAM_GROUP, F.col("hour.start").cast("timestamp_ntz").alias("hour_start"),
                        "peak_util")


def _write_batch(batch: DataFrame, batch_id, out_dir: str, threshold: float) -> None:
    batch = batch.persist()
    batch.write.mode("overwrite").parquet(f"{out_dir}/peaks/batch={batch_id}")
    alerts = batch.where(F.col("peak_util") > F.lit(threshold))
    alerts.write.mode("overwrite").parquet(f"{out_dir}/alerts/batch={batch_id}")
    batch.unpersist()


def read_output(spark: SparkSession, out_dir: str, kind: str, streamed_only: bool = False) -> DataFrame:
    """All rows of ``peaks`` or ``alerts`` written so far (one row per group-hour)."""
    try:
        rows = spark.read.parquet(f"{out_dir}/{kind}")
        if streamed_only:
            rows = rows.where(F.col("batch").cast("string") != F.lit(CLOSED_BATCH))
        return rows.select(*PEAK_COLUMNS)
    except AnalysisException:
        return spark.createDataFrame([], "hub_id string, cmts_id string, cable_mac string, "
                                         "sg_id int, hour_start timestamp_ntz, peak_util double")


def run_hourly_peaks(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    lateness: str = "2 hours",
    threshold: float = 80.0,
    close_input: bool = True,
    max_files_per_trigger: int | None = None,
    every: str | None = None,
):
    """Process sample files into hourly peaks and alerts.

    Without ``every``: every file available now, then stop (closing the
    input if asked). With ``every``: keep running on that processing-time
    trigger and return the running query of the peaks (``spark.streams`` also has
    that of untimed samples); hours are emitted as the watermark passes them. The checkpoint under ``out_dir`` remembers
    finished batches, so a later call continues with new files only.
    """
    stream = table_stream(spark, tables_dir, "up_sg_util_facts", max_files_per_trigger)
    trigger = {"processingTime": every} if every else {"availableNow": True}

    def keep_untimed(batch: DataFrame, batch_id) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/untimed/batch={batch_id}")

    untimed = (stream.where(F.col("start_time").isNull()).writeStream.option("checkpointLocation", f"{out_dir}/untimed_checkpoint")
               .foreachBatch(keep_untimed).trigger(**trigger).start())
    query = (hourly_peak_stream(stream, lateness).writeStream.outputMode("append")
             .option("checkpointLocation", f"{out_dir}/checkpoint")
             .foreachBatch(lambda df, i: _write_batch(df, i, out_dir, threshold)).trigger(**trigger).start())
    if every:
        return query
    query.awaitTermination()
    untimed.awaitTermination()
    if close_input:
        _close(spark, tables_dir, out_dir, query, threshold)
    return None


def _close(spark: SparkSession, tables_dir: str, out_dir: str, query, threshold: float) -> None:
    """Write the hours still open at the end of a closed input, once."""
    progress = query.lastProgress or {}
    mark = (progress.get("eventTime") or {}).get("watermark")
    samples = read_table(spark, tables_dir, "up_sg_util_facts").where(F.col("start_time").isNotNull())
    if mark:
        watermark = dt.datetime.fromisoformat(mark.replace("Z", "+00:00")).replace(tzinfo=None)
        cutoff = F.lit((watermark - dt.timedelta(hours=1)).isoformat(sep=" ")).cast("timestamp_ntz")
        samples = samples.where(F.col("start_time") > cutoff)
        open_hours = hourly_peaks(samples, UPSTREAM_GROUP).where(
            F.col("hour_start") + F.expr("INTERVAL 1 HOUR") > F.lit(watermark.isoformat(sep=" "))
            .cast("timestamp_ntz"))
    else:
        open_hours = hourly_peaks(samples, UPSTREAM_GROUP)
    emitted = read_output(spark, out_dir, "peaks", streamed_only=True)
    if mark:
        emitted = emitted.where(F.col("hour_start") > cutoff - F.expr("INTERVAL 1 HOUR"))
    fresh = anti_join_null_safe(open_hours.select(*PEAK_COLUMNS), emitted,
                                [*UPSTREAM_GROUP, "hour_start"])
    _write_batch(fresh, CLOSED_BATCH, out_dir, threshold)
