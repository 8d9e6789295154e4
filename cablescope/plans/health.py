"""Daily fiber-node health: ranking, documents, run metrics and history.

The ranking is one lazy plan per run. A range of days is the same plan with
``ptime`` in every key, so the history needs no loop over days on the
driver; each day is still computed exactly as its own run would be, because
clone removal, the worst category, the largest node and the ranking are all
keyed by day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cablescope.functions.joins import join_null_safe
from cablescope.operators import health as H
from cablescope.operators.filters import day_slice
from cablescope.operators.topology import topology_audit
from cablescope.session import replaced, side_by_side, stored, temporary_tables
from cablescope.sinks.documents import document_id
from cablescope.sources.tables import Tables, opened

DOCUMENT_FIELDS = (
    ("fiber_node", "FIBER_NODE"), ("cmts_id", "CMTS_ID"), ("good", "Good"), ("warning", "Warning"),
    ("critical", "Critical"), ("offline", "Offline"), ("total_modems", "Total_Modems"),
    ("critical_rate", "Critical_Rate"), ("warning_rate", "Warning_Rate"),
    ("node_size_amplified", "Node_Size_Amplified"), ("health_score", "Health_Score"),
    ("attention_priority", "Attention_Priority"),
)


def node_health_range(tables: Tables, first, last=None) -> DataFrame:
    """Node ranking for each day in [first, last] (``ptime`` included)."""
    return H.node_health(
        tables("cm_scq_up_day_facts"), tables("cm_status_day_facts"),
        tables("channel_to_cmts_fiber_node"), first, last)


def node_health_report(tables: Tables, day) -> DataFrame:
    """The day's node ranking, worst first."""
    return node_health_range(tables, day).drop("ptime").orderBy("attention_priority")


def health_documents(ranking: DataFrame) -> DataFrame:
    """Ranking rows (with ``ptime``) as documents stamped at noon of the day.

    The day is kept as ``day`` for partitioning the output.
    """
    stamp = F.date_format(
        F.col("ptime").cast("timestamp_ntz") + F.expr("INTERVAL 12 HOURS"), "yyyy-MM-dd'T'HH:mm:ss")
    return ranking.select(
        document_id("fiber_node", "cmts_id", "ptime").alias("doc_id"),
        *[F.col(src).alias(dst) for src, dst in DOCUMENT_FIELDS],
        stamp.alias("PTIME"),
        F.col("ptime").alias("day"),
    )


def classify_days(tables: Tables, first, last=None) -> tuple[DataFrame, DataFrame]:
    """(modem-days, classified modems) of [first, last], both stored.

    The readings are scanned once for the ranking and the metrics together.
    """
    days = stored(H.modem_days(tables("cm_scq_up_day_facts"), first, last), "modem-days")
    status = H.status_rows(tables("cm_status_day_facts"), first, last)
    return days, stored(H.classify(H.kept_modems(days), status), "classified-modems")


def health_run_metrics(tables: Tables, first, last=None, classes: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Data counts of the daily health run, one row per day of [first, last].

    ``classes`` is what ``classify_days`` gave for the same days, if at hand.
    Days without readings still get a row of zeros.
    """
    modems, classified = classes or classify_days(tables, first, last)
    last = last or first
    days = tables.spark.createDataFrame([(str(first), str(last))], "a string, b string").select(
        F.explode(F.sequence(F.col("a").cast("date"), F.col("b").cast("date"))).alias("ptime"))
    status = day_slice(tables("cm_status_day_facts"), first, last)
    mapped = tables("channel_to_cmts_fiber_node").select("cmts_id", "channel_name").distinct()
    counted = join_null_safe(classified, mapped.withColumn("mapped", F.lit(True)), ["cmts_id", "channel_name"])
    count = F.count(F.lit(1))
    parts = [
        modems.groupBy("ptime").agg(
            F.sum("fact_rows").alias("fact_rows"), F.sum("readings").alias("distinct_rows"),
            F.count("cm_mac").alias("modems"),
            F.count_if(F.col("cm_mac").isNotNull() & (F.col("readings") > 8)).alias("clone_macs")),
        counted.groupBy("ptime").agg(
            count.alias("classified_rows"), F.count_if(F.col("mapped").isNull()).alias("unmapped_rows"),
            *[F.count_if(F.col("category") == c).alias(f"{c.lower()}_rows") for c in H.CATEGORIES]),
        H.kept_modems(modems).join(status.select("cm_mac", "ptime"), ["cm_mac", "ptime"], "left_anti")
        .groupBy("ptime").agg(count.alias("no_status_modems")),
    ]
    out = days
    for p in parts:
        out = out.join(p, "ptime", "left")

    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    return out.select(
        F.col("ptime").alias("day"), z("fact_rows"), z("distinct_rows"), z("modems"), z("clone_macs"),
        (z("modems") - z("clone_macs")).alias("modems_kept"), z("classified_rows"), z("no_status_modems"),
        *[z(f"{c.lower()}_rows") for c in H.CATEGORIES], z("unmapped_rows"))


def run_daily_health(
    spark: SparkSession, tables_dir: str | Tables, day, out_dir: str, sender=None,
) -> DataFrame:
    """The daily job: ranking, documents, topology audit and run metrics.

    The audit is a side report: a failure there is recorded and never stops
    the ranking. Metrics are stored per day (a rerun replaces that day's
    row). The three are written side by side. Returns the ranking as written.
    """
    from cablescope.sinks.documents import write_documents

    tables = opened(spark, tables_dir)

    def rank() -> DataFrame:
        ranking = H.rank_nodes(classes[1], tables("channel_to_cmts_fiber_node"))
        ranking = replaced(ranking.drop("ptime"), f"{out_dir}/node_health/ptime={day}")
        write_documents(health_documents(ranking.withColumn("ptime", F.lit(str(day)).cast("date"))),
                        target=None if sender else f"{out_dir}/health_documents",
                        partition_col="day", sender=sender, periods=[str(day)])
        return ranking

    def audit() -> None:
        try:
            topology_audit(tables("channel_to_cmts_fiber_node")).withColumn(
                "day", F.lit(str(day)).cast("date")).write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{out_dir}/topology_audit")
        except Exception as exc:  # the audit reports; it never fails the health run
            spark.createDataFrame([(str(day), repr(exc))], "day string, error string").write.mode(
                "append").json(f"{out_dir}/topology_audit_errors")

    def measure() -> None:
        replaced(health_run_metrics(tables, day, classes=classes).drop("day"), f"{out_dir}/run_metrics/day={day}")

    with temporary_tables(spark):
        classes = classify_days(tables, day)
        return side_by_side(spark, [rank, audit, measure])[0]


def days_between(first, last) -> list[str]:
    a, b = dt.date.fromisoformat(str(first)), dt.date.fromisoformat(str(last))
    return [(a + dt.timedelta(days=i)).isoformat() for i in range((b - a).days + 1)]
