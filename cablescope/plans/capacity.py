"""Weekly capacity report per upstream service group, single week or history.

One lazy plan: the shuffles sit at the aggregations over the fact tables;
the joins that assemble the report are between tables of one row per
service group or MAC domain.

The history runs every week in one job. Periods are a small parameter
table; samples and daily facts meet it through equi-joins on a day key
(each period covers eight days), so no range or nested-loop join is needed,
and every aggregation carries ``period_start`` in its key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cablescope.functions.expressions import date_literal, group_label, truncate_to_int
from cablescope.functions.joins import join_null_safe
from cablescope.operators.filters import date_range, drop_unmapped, fill_defaults
from cablescope.operators.inventory import (
    downstream_channel_count,
    downstream_modem_count,
    latest_day,
    modem_counts,
    modem_profile_mix,
    service_group_topology,
    upstream_channel_count,
)
from cablescope.operators.utilization import (
    channel_minislot_peak,
    downstream_utilization,
    group_minislot_peak,
    hourly_peaks,
    summarize_hours,
    upstream_utilization,
)
from cablescope.schemas import DOWNSTREAM_GROUP, MAC_DOMAIN, SERVICE_GROUP, UPSTREAM_GROUP
from cablescope.sinks.documents import document_id
from cablescope.sources.tables import Tables

REPORT_COLUMNS = (
    "hub_id", "cmts_id", "cable_mac", "sg_id", "us_max_util", "us_avg_util", "us_above_thresh",
    "us_total_count", "iso_time_s", "hub_id_ds", "ds_max_util", "ds_avg_util", "ds_above_thresh",
    "ds_total_count", "iso_time_s_ds", "ds_avg_profile", "us_avg_profile", "cm_count",
    "channel_count", "fiber_node", "uchc", "us_cm_count", "docsis20_cm_count", "docsis30_cm_count",
    "docsis31_cm_count", "sg_size", "ds_cm_count", "ms_utilization",
)


def parse_time(value: str | dt.datetime) -> dt.datetime:
    return value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(str(value))


def report_period(as_of: str | dt.datetime) -> tuple[dt.date, dt.date]:
    """(start, end) dates of the week ending at ``as_of``: date(as_of) - 7 days to date(as_of)."""
    end = parse_time(as_of).date()
    return end - dt.timedelta(days=7), end


def _assemble(
    up: DataFrame, down: DataFrame, profile: DataFrame, ds_channels: DataFrame,
    topology: DataFrame, uchc: DataFrame, counts: DataFrame, minislot: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    mac = [*by, *MAC_DOMAIN]
    sg = [*by, *SERVICE_GROUP]
    down = down.select(
        *by, F.col("hub_id").alias("hub_id_ds"), *MAC_DOMAIN, "ds_max_util", "ds_avg_util",
        "ds_above_thresh", "ds_total_count", F.col("iso_time_s").alias("iso_time_s_ds"))
    report = join_null_safe(up, down, mac)
    report = join_null_safe(report, profile, mac)
    report = join_null_safe(report, ds_channels, list(MAC_DOMAIN))
    report = join_null_safe(report, topology.select(*SERVICE_GROUP, "fiber_node"), list(SERVICE_GROUP))
    report = join_null_safe(report, uchc, list(SERVICE_GROUP))
    report = join_null_safe(report, counts.select(
        *sg, "us_cm_count", "docsis20_cm_count", "docsis30_cm_count", "docsis31_cm_count",
        "sg_size"), sg)
    report = join_null_safe(report, minislot, sg)
    report = join_null_safe(report, downstream_modem_count(counts, by), mac)
    return report.select(*by, *REPORT_COLUMNS)


def capacity_report(tables: Tables, as_of: str | dt.datetime, threshold: float = 80.0) -> DataFrame:
    """Weekly capacity report; utilization rows decide which groups appear."""
    start, end = report_period(as_of)
    t = parse_time(as_of)
    week = (t - dt.timedelta(days=7), t)
    config = tables("up_channel_config")
    counts = modem_counts(latest_day(tables("cm_scq_up_day_facts")), config, tables("cm_attributes"))
    return _assemble(
        up=upstream_utilization(tables.between("up_sg_util_facts", *week), t, threshold),
        down=downstream_utilization(tables.between("down_sg_util_facts", *week), t, threshold),
        profile=modem_profile_mix(latest_day(tables("cm_data_day_facts"))),
        ds_channels=downstream_channel_count(tables("down_channel_config")),
        topology=service_group_topology(config, tables("channel_to_phy_fiber_node")),
        uchc=upstream_channel_count(config),
        counts=counts,
        minislot=group_minislot_peak(channel_minislot_peak(tables("up_util_facts"), start, end), config),
    )


def periods_table(spark: SparkSession, as_ofs: Sequence[str | dt.datetime]) -> DataFrame:
    """One row per report week: period_start, as_of (zone-less) and its date."""
    rows = [(parse_time(a).isoformat(sep=" "),) for a in as_ofs]
    base = spark.createDataFrame(rows, "as_of_text string")
    as_of = F.col("as_of_text").cast("timestamp_ntz")
    return base.select(
        F.date_sub(F.to_date(as_of), 7).alias("period_start"),
        as_of.alias("as_of"),
        F.to_date(as_of).alias("as_of_date"),
    ).distinct()


def period_days(periods: DataFrame) -> DataFrame:
    """Each period with the eight dates its week touches (bounded by the parameter list)."""
    return F.broadcast(periods.select(
        "period_start", "as_of",
        F.explode(F.sequence(F.col("period_start"), F.col("as_of_date"))).alias("day")))


def samples_by_period(samples: DataFrame, days: DataFrame) -> DataFrame:
    """Samples tagged with every period whose [as_of - 7 days, as_of] holds them."""
    tagged = samples.join(days, F.to_date(samples["start_time"]) == days["day"])
    keep = F.col("start_time").between(F.col("as_of") - F.expr("INTERVAL 7 DAYS"), F.col("as_of"))
    return tagged.where(keep).drop("day", "as_of")


def latest_day_by_period(facts: DataFrame, periods: DataFrame) -> DataFrame:
    """Fact rows on each period's latest ``ptime`` at or before date(as_of).

    The latest day per period comes from an ordered scan over the distinct
    days plus the period dates (one row per calendar day), so the facts then
    meet it through an equi-join on ``ptime``.
    """
    days = facts.select(F.col("ptime").alias("d")).where(F.col("d").isNotNull()).distinct().select(
        "d", F.col("d").alias("latest"), F.lit(None).cast("date").alias("period_start"),
        F.lit(0).alias("kind"))
    marks = periods.select(
        F.col("as_of_date").alias("d"), F.lit(None).cast("date").alias("latest"), "period_start",
        F.lit(1).alias("kind"))
    order = Window.orderBy("d", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    chosen = (days.unionByName(marks)
              .withColumn("latest", F.last("latest", ignorenulls=True).over(order))
              .where((F.col("kind") == 1) & F.col("latest").isNotNull())
              .select("period_start", F.col("latest").alias("ptime")))
    return facts.join(F.broadcast(chosen), "ptime")


def capacity_history(
    tables: Tables, as_ofs: Sequence[str | dt.datetime], threshold: float = 80.0,
) -> DataFrame:
    """Capacity report rows for every week, keyed by ``period_start``."""
    spark = tables.spark
    periods = periods_table(spark, as_ofs)
    days = period_days(periods)
    by = ("period_start",)
    first, last = min(map(parse_time, as_ofs)) - dt.timedelta(days=7), max(map(parse_time, as_ofs))

    def in_range(name: str) -> DataFrame:
        """Samples of all weeks together: literal bounds that reach the scan."""
        return tables.between(name, first, last)

    def recent(name: str) -> DataFrame:
        """Daily facts from the latest day that the first week sees to the end of the last week."""
        facts = tables(name).where(F.col("ptime") <= date_literal(last.date()))
        seen = facts.where(F.col("ptime") <= date_literal(min(map(parse_time, as_ofs)).date()))
        return facts.where(F.col("ptime") >= seen.agg(F.coalesce(F.max("ptime"), date_literal("0001-01-01"))).scalar())

    up_peaks = hourly_peaks(samples_by_period(in_range("up_sg_util_facts"), days), UPSTREAM_GROUP, by)
    down_peaks = hourly_peaks(samples_by_period(in_range("down_sg_util_facts"), days), DOWNSTREAM_GROUP, by)
    config = tables("up_channel_config")
    readings = latest_day_by_period(recent("cm_scq_up_day_facts"), periods)
    counts = modem_counts(readings, config, tables("cm_attributes"), by)
    minislot_rows = date_range(tables("up_util_facts"), first.date(), last.date()).join(days.drop("as_of"), F.col("ptime") == F.col("day"))
    minislot = group_minislot_peak(channel_minislot_peak(minislot_rows, None, None, by), config, by)
    return _assemble(
        up=summarize_hours(up_peaks, UPSTREAM_GROUP, "us", threshold, by),
        down=summarize_hours(down_peaks, DOWNSTREAM_GROUP, "ds", threshold, by),
        profile=modem_profile_mix(latest_day_by_period(recent("cm_data_day_facts"), periods), by),
        ds_channels=downstream_channel_count(tables("down_channel_config")),
        topology=service_group_topology(config, tables("channel_to_phy_fiber_node")),
        uchc=upstream_channel_count(config),
        counts=counts,
        minislot=minislot,
        by=by,
    )


CAPACITY_DOCUMENT_TYPE = "up-sg-util-facts"


def capacity_documents(
    report: DataFrame, start: str | dt.date, defaults: dict | None = None, keep: Sequence[str] = (),
) -> DataFrame:
    """Search documents of the weekly report: mapped groups only, numbers truncated.

    ``keep`` names columns of the report to add as they are.

    The document stamp is the period start plus one day at midnight, with a
    literal ``Z``. ``doc_id`` hashes both hubs, the service group and the
    period, so reruns of a week overwrite instead of adding documents.
    NULL figures are published as NULL; ``defaults`` (field -> value) fills
    them in the finished documents when a consumer needs numbers.
    """
    stamp_day = dt.date.fromisoformat(str(start)) + dt.timedelta(days=1)
    stamp = F.lit(f"{stamp_day.isoformat()}T00:00:00Z")
    n = truncate_to_int
    mapped = drop_unmapped(report)
    docs = mapped.select(
        document_id("hub_id", "hub_id_ds", "cmts_id", "cable_mac", "sg_id", F.lit(str(start))).alias("doc_id"),
        stamp.alias("@timestamp"),
        F.lit("1").alias("@version"),
        F.lit(CAPACITY_DOCUMENT_TYPE).alias("type"),
        F.col("hub_id").alias("hub_id"),
        F.col("cmts_id").alias("cmts_id"),
        F.col("cable_mac").alias("cable_mac"),
        F.col("sg_id").alias("sg_id"),
        group_label("cmts_id", "cable_mac").alias("G-DSG"),
        group_label("cmts_id", "cable_mac", "sg_id").alias("G-USG"),
        stamp.alias("iso_time_s"),
        F.col("fiber_node"),
        n("ds_cm_count").alias("ds_modem_count"),
        n("us_cm_count").alias("us_modem_count"),
        n("sg_size").alias("sg_size"),
        n("us_max_util").alias("us_max_util"),
        n("us_avg_util").alias("us_avg_util"),
        n("us_above_thresh").alias("us_above_thresh"),
        n("uchc").alias("us_chcount"),
        n("ds_max_util").alias("ds_max_util"),
        n("ds_avg_util").alias("ds_avg_util"),
        n("ds_above_thresh").alias("ds_above_thresh"),
        n("channel_count").alias("ds_chcount"),
        n("docsis20_cm_count").alias("docsis20_cm_count"),
        n("docsis30_cm_count").alias("docsis30_cm_count"),
        n("docsis31_cm_count").alias("docsis31_cm_count"),
        n("ms_utilization").alias("ms_utilization"),
        n("ds_avg_profile").alias("ds_mix_profile"),
        n("us_avg_profile").alias("us_mix_profile"),
        *keep,
    )
    return fill_defaults(docs, defaults) if defaults else docs

