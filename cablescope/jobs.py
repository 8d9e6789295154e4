"""One callable per report: ``job(spark, tables_dir, **parameters) -> DataFrame``.

``tables_dir`` holds the eleven telemetry tables as ``<name>.parquet``; reports
and health jobs also take opened ``sources.tables.Tables``, such as landed ones.
Defaults are the reporting periods the tables cover (January 2026); pass
other values for other periods. Jobs that keep state (history, streams,
landing) take an ``out_dir``; without one they use a fresh folder under the
cluster's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cablescope.operators import health as H
from cablescope.operators import inventory as I
from cablescope.operators import modems as M
from cablescope.operators import quality as Q
from cablescope.operators import series as S
from cablescope.operators import topology as TP
from cablescope.operators import utilization as U
from cablescope.plans import capacity as C
from cablescope.plans import health as PH
from cablescope.plans.feed import downstream_feed as _downstream_feed
from cablescope.plans.partitioned import write_by_period
from cablescope.session import replaced, run_folder, stored
from cablescope.sources.tables import Tables, opened

AS_OF = "2026-01-26 06:00:00"
DAY = "2026-01-25"
FIRST_DAY, LAST_DAY = "2026-01-05", "2026-02-01"
HISTORY_AS_OFS = (
    "2026-01-12 06:00:00", "2026-01-19 06:00:00", "2026-01-26 06:00:00", "2026-02-02 06:00:00",
)


def _t(spark: SparkSession, tables_dir: str | Tables) -> Tables:
    return opened(spark, tables_dir)


def _week(spark, tables_dir, name: str, as_of) -> DataFrame:
    """The samples that a report of the week up to ``as_of`` needs."""
    end = C.parse_time(as_of)
    return _t(spark, tables_dir).between(name, end - dt.timedelta(days=7), end)


# ---- utilization -------------------------------------------------------------------------

def upstream_utilization(spark, tables_dir, as_of=AS_OF, threshold=80.0) -> DataFrame:
    """Weekly upstream load per service group (hourly peaks, seven days to as_of)."""
    return U.upstream_utilization(_week(spark, tables_dir, "up_sg_util_facts", as_of), as_of, threshold)


def downstream_utilization(spark, tables_dir, as_of=AS_OF, threshold=80.0) -> DataFrame:
    """Weekly downstream load per MAC domain."""
    return U.downstream_utilization(_week(spark, tables_dir, "down_sg_util_facts", as_of), as_of, threshold)


def hourly_sg_peaks(spark, tables_dir) -> DataFrame:
    """Hourly peak upstream utilization per service group, whole history."""
    return U.hourly_peaks(_t(spark, tables_dir).up_sg_util_facts, U.UPSTREAM_GROUP)


def hourly_dsg_peaks(spark, tables_dir) -> DataFrame:
    """Hourly peak downstream utilization per MAC domain, whole history."""
    return U.hourly_peaks(_t(spark, tables_dir).down_sg_util_facts, U.DOWNSTREAM_GROUP)


def channel_minislot_peak(spark, tables_dir, start="2026-01-19", end="2026-01-26") -> DataFrame:
    """Peak daily minislot utilization per upstream channel over [start, end]."""
    return U.channel_minislot_peak(_t(spark, tables_dir).up_util_facts, start, end)


def group_minislot_peak(spark, tables_dir, start="2026-01-19", end="2026-01-26") -> DataFrame:
    """Peak minislot utilization per configured service group."""
    t = _t(spark, tables_dir)
    return U.group_minislot_peak(U.channel_minislot_peak(t.up_util_facts, start, end),
                                 t.up_channel_config)


def top_hot_service_groups(spark, tables_dir, as_of=AS_OF, threshold=80.0, k=20) -> DataFrame:
    """The k service groups with most hours above threshold in the week."""
    return U.top_hot_service_groups(upstream_utilization(spark, tables_dir, as_of, threshold), k)


def sg_daily_peaks(spark, tables_dir) -> DataFrame:
    """Daily busy-hour figures per upstream service group."""
    return U.sg_daily_peaks(_t(spark, tables_dir).up_sg_util_facts)


def hub_utilization_rollup(spark, tables_dir, as_of=AS_OF, threshold=80.0) -> DataFrame:
    """Weekly upstream load per hub."""
    return U.hub_utilization_rollup(upstream_utilization(spark, tables_dir, as_of, threshold))


def week_over_week_utilization(spark, tables_dir) -> DataFrame:
    """Change of each group's weekly load against the previous week."""
    return U.week_over_week_utilization(_t(spark, tables_dir).up_sg_util_facts)


def consecutive_hot_weeks(spark, tables_dir) -> DataFrame:
    """Longest run of consecutive hot weeks per upstream service group."""
    return U.consecutive_hot_weeks(_t(spark, tables_dir).up_sg_util_facts)


def hourly_load_series(spark, tables_dir, max_gap=3) -> DataFrame:
    """Every hour of each upstream service group's load, with gaps filled and marked."""
    return S.hourly_load_series(_t(spark, tables_dir).up_sg_util_facts, max_gap)


def maintenance_windows(spark, tables_dir, length=4) -> DataFrame:
    """The quietest successive hours of the week for work on each fiber node, and the modems it would cut off."""
    t = _t(spark, tables_dir)
    return S.maintenance_windows(t.up_sg_util_facts, t.up_channel_config, t.channel_to_cmts_fiber_node, t.cm_scq_up_day_facts, length)


def node_split_effect(spark, tables_dir, days=7) -> DataFrame:
    """Whether each change of a service group's fiber nodes lowered its load, against the groups left as they were."""
    from cablescope.operators.splits import node_split_effect as effect

    t = _t(spark, tables_dir)
    return effect(t.up_sg_util_facts, t.up_channel_config, t.channel_to_phy_fiber_node, days)


def modem_master_records(spark, tables_dir) -> DataFrame:
    """One current record per modem, drawn from all modem tables."""
    t = _t(spark, tables_dir)
    return M.modem_master_records(t.cm_scq_up_day_facts, t.cm_data_day_facts, t.cm_status_day_facts, t.cm_attributes)


def hour_of_week_profile(spark, tables_dir) -> DataFrame:
    """Typical load per weekday and hour per upstream service group."""
    return U.hour_of_week_profile(_t(spark, tables_dir).up_sg_util_facts)


def stale_service_groups(spark, tables_dir, as_of=AS_OF) -> DataFrame:
    """Configured service groups without samples in the week before as_of."""
    t = _t(spark, tables_dir)
    return U.stale_service_groups(t.up_sg_util_facts, t.up_channel_config, as_of)


def sample_gaps(spark, tables_dir, max_gap_minutes=30) -> DataFrame:
    """Polling gaps longer than max_gap per upstream service group."""
    return U.sample_gaps(_t(spark, tables_dir).up_sg_util_facts, max_gap_minutes)


def utilization_anomalies(spark, tables_dir, z=3.0) -> DataFrame:
    """Hourly peaks far from the group's usual level for that hour of day."""
    return U.utilization_anomalies(_t(spark, tables_dir).up_sg_util_facts, z)


def capacity_exhaustion_eta(spark, tables_dir, origin=FIRST_DAY) -> DataFrame:
    """Weekly peak trend and the week it would reach full load."""
    return U.capacity_exhaustion_eta(_t(spark, tables_dir).up_sg_util_facts, origin)


def approx_utilization_quantiles(spark, tables_dir, as_of=AS_OF) -> DataFrame:
    """Approximate p50/p95/p99 of the week's samples per service group."""
    return U.approx_utilization_quantiles(_week(spark, tables_dir, "up_sg_util_facts", as_of), as_of)


def sg_peak_forecast(spark, tables_dir) -> DataFrame:
    """Next week's hourly peak profile per service group from all past weeks."""
    return U.sg_peak_forecast(_t(spark, tables_dir).up_sg_util_facts)


# ---- inventory and capacity ---------------------------------------------------------------

def modem_profile_mix(spark, tables_dir) -> DataFrame:
    """Mean provisioned ceilings and modem count per MAC domain, latest day."""
    return I.modem_profile_mix(I.latest_day(_t(spark, tables_dir).cm_data_day_facts))


def profile_tier_distribution(spark, tables_dir) -> DataFrame:
    """Modems per MAC domain and downstream tier, latest day."""
    return I.profile_tier_distribution(I.latest_day(_t(spark, tables_dir).cm_data_day_facts))


def downstream_channel_count(spark, tables_dir, width=6_000_000) -> DataFrame:
    """6 MHz downstream channels configured per MAC domain."""
    return I.downstream_channel_count(_t(spark, tables_dir).down_channel_config, width)


def downstream_width_capacity(spark, tables_dir) -> DataFrame:
    """Configured downstream spectrum per MAC domain, narrow versus wide."""
    return I.downstream_width_capacity(_t(spark, tables_dir).down_channel_config)


def upstream_channel_count(spark, tables_dir) -> DataFrame:
    """Distinct configured upstream channels per service group."""
    return I.upstream_channel_count(_t(spark, tables_dir).up_channel_config)


def service_group_size(spark, tables_dir) -> DataFrame:
    """Configured service groups per MAC domain."""
    return I.service_group_size(_t(spark, tables_dir).up_channel_config)


def service_group_topology(spark, tables_dir) -> DataFrame:
    """Reference channel, joined channel count and fiber node per service group."""
    t = _t(spark, tables_dir)
    return I.service_group_topology(t.up_channel_config, t.channel_to_phy_fiber_node)


def modem_counts(spark, tables_dir) -> DataFrame:
    """Distinct modems per service group on the latest day, by capability."""
    t = _t(spark, tables_dir)
    return I.modem_counts(I.latest_day(t.cm_scq_up_day_facts), t.up_channel_config, t.cm_attributes)


def approx_modems_per_sg(spark, tables_dir) -> DataFrame:
    """Estimated distinct modems per service group on the latest day."""
    t = _t(spark, tables_dir)
    return I.approx_modems_per_sg(I.latest_day(t.cm_scq_up_day_facts), t.up_channel_config)


def downstream_modem_count(spark, tables_dir) -> DataFrame:
    """Sum of service-group modem counts per MAC domain."""
    return I.downstream_modem_count(modem_counts(spark, tables_dir))


def modem_reference_channel(spark, tables_dir) -> DataFrame:
    """Smallest channel name per modem over all history."""
    return I.modem_reference_channel(_t(spark, tables_dir).cm_scq_up_day_facts)


def current_channel_nodes(spark, tables_dir) -> DataFrame:
    """Upstream channel-to-node pairs of the latest physical snapshot."""
    return I.current_channel_nodes(_t(spark, tables_dir).channel_to_phy_fiber_node)


def channel_node_fanout(spark, tables_dir) -> DataFrame:
    """Channels feeding two or more nodes in the latest physical snapshot."""
    return I.channel_node_fanout(current_channel_nodes(spark, tables_dir))


def modems_in_two_groups(spark, tables_dir) -> DataFrame:
    """Modem-days seen on channels of several service groups."""
    t = _t(spark, tables_dir)
    return I.modems_in_two_groups(t.cm_scq_up_day_facts, t.up_channel_config)


def unmatched_attributes(spark, tables_dir) -> DataFrame:
    """Modems whose attributes row is missing or keyed in another letter case."""
    t = _t(spark, tables_dir)
    return I.unmatched_attributes(t.cm_scq_up_day_facts, t.cm_attributes)


def sg_subscriber_load(spark, tables_dir, as_of=AS_OF) -> DataFrame:
    """Weekly upstream peak per 100 modems per service group, ranked."""
    return I.sg_subscriber_load(upstream_utilization(spark, tables_dir, as_of),
                                modem_counts(spark, tables_dir))


def capability_mix_per_node(spark, tables_dir, day=DAY) -> DataFrame:
    """DOCSIS capability mix of the modems each fiber node serves on a day."""
    t = _t(spark, tables_dir)
    readings = t.cm_scq_up_day_facts.where(F.col("ptime") == F.lit(str(day)).cast("date"))
    return I.capability_mix_per_node(readings, t.channel_to_cmts_fiber_node, t.cm_attributes)


def capacity_report(spark, tables_dir, as_of=AS_OF, threshold=80.0) -> DataFrame:
    """Weekly capacity report per upstream service group."""
    return C.capacity_report(_t(spark, tables_dir), as_of, threshold)


def capacity_documents(spark, tables_dir, as_of=AS_OF, out_dir: str | None = None) -> DataFrame:
    """The weekly capacity report as search documents (mapped groups only), written under ``out_dir``.

    A rerun of a week replaces that week's documents.
    """
    from cablescope.sinks.documents import write_documents

    start, _ = C.report_period(as_of)
    docs = stored(C.capacity_documents(capacity_report(spark, tables_dir, as_of), start), "capacity_documents")
    write_documents(docs.withColumn("week", F.lit(str(start))),
                    f"{out_dir or run_folder(spark, 'capacity_documents')}/capacity_documents",
                    partition_col="week", periods=[str(start)])
    return docs


def capacity_history(
    spark, tables_dir, as_ofs: Sequence[str] = HISTORY_AS_OFS, out_dir: str | None = None, at_once: int = 4,
) -> DataFrame:
    """Capacity report for every week, one partition per week under ``out_dir``.

    Weeks already written under ``out_dir`` are not recomputed. ``at_once``
    weeks share a job; a run that is stopped keeps those of finished jobs.
    """
    out_dir = out_dir or run_folder(spark, "capacity_history")
    tables = _t(spark, tables_dir)
    by_start = {str(C.report_period(a)[0]): a for a in as_ofs}
    if len(by_start) < len(set(as_ofs)):
        raise ValueError("two report times fall on one date; a week has one report")

    def build(starts):
        return C.capacity_history(tables, [by_start[s] for s in starts])

    return write_by_period(spark, build, list(by_start), "period_start", out_dir, at_once)


# ---- health -------------------------------------------------------------------------------

def cloned_modems(spark, tables_dir, day=DAY, max_rows=8) -> DataFrame:
    """MACs with more readings on the day than one modem can have."""
    facts = H.day_facts(_t(spark, tables_dir).cm_scq_up_day_facts, day)
    return H.cloned_modems(facts, max_rows).drop("ptime")


def channel_health_status(spark, tables_dir, day=DAY) -> DataFrame:
    """Status of each modem channel reading of the day from its error rates."""
    return H.channel_health_status(H.day_facts(_t(spark, tables_dir).cm_scq_up_day_facts, day))


def modem_day_summary(spark, tables_dir, day=DAY) -> DataFrame:
    """One health summary per modem and day, clones removed."""
    facts = H.day_facts(_t(spark, tables_dir).cm_scq_up_day_facts, day)
    return H.modem_day_summary(H.channel_health_status(facts))


def classified_modems(spark, tables_dir, day=DAY) -> DataFrame:
    """Daily modem classification into Good, Warning, Critical or Offline."""
    t = _t(spark, tables_dir)
    return H.classified_modems(t.cm_scq_up_day_facts, t.cm_status_day_facts, day)


def modem_worst_category(spark, tables_dir, day=DAY) -> DataFrame:
    """Each modem's worst category, on every node its channel feeds."""
    t = _t(spark, tables_dir)
    return H.modem_worst_category(classified_modems(spark, tables_dir, day),
                                  t.channel_to_cmts_fiber_node).drop("ptime")


def node_category_counts(spark, tables_dir, day=DAY) -> DataFrame:
    """Modems per fiber node and CMTS in each worst category."""
    t = _t(spark, tables_dir)
    worst = H.modem_worst_category(classified_modems(spark, tables_dir, day),
                                   t.channel_to_cmts_fiber_node)
    return H.node_category_counts(worst).drop("ptime")


def unmapped_modems(spark, tables_dir, day=DAY) -> DataFrame:
    """Classified modems whose channel feeds no known node."""
    t = _t(spark, tables_dir)
    return H.unmapped_modems(classified_modems(spark, tables_dir, day),
                             t.channel_to_cmts_fiber_node).drop("ptime")


def node_health_report(spark, tables_dir, day=DAY, out_dir: str | None = None) -> DataFrame:
    """Daily ranking of fiber nodes by health score, worst first.

    Runs the daily job, so the topology audit and the run's metrics are stored
    under ``out_dir`` as well.
    """
    return daily_health_run(spark, tables_dir, day, out_dir).orderBy("attention_priority")


def health_documents(spark, tables_dir, day=DAY, out_dir: str | None = None) -> DataFrame:
    """The daily node ranking as documents with stable ids, written under ``out_dir``.

    A rerun for the same day replaces that day's documents.
    """
    from cablescope.sinks.documents import write_documents

    docs = stored(PH.health_documents(PH.node_health_range(_t(spark, tables_dir), day)), "health_documents")
    write_documents(docs, f"{out_dir or run_folder(spark, 'health_documents')}/health_documents",
                    partition_col="day", periods=[str(day)])
    return docs.drop("day")


def health_run_metrics(spark, tables_dir, day=DAY, out_dir: str | None = None) -> DataFrame:
    """Data counts of the daily health run, stored in the metrics table under ``out_dir``."""
    metrics = PH.health_run_metrics(_t(spark, tables_dir), day)
    out_dir = out_dir or run_folder(spark, "health_run_metrics")
    kept = replaced(metrics.drop("day"), f"{out_dir}/run_metrics/day={day}")
    return kept.select(F.lit(str(day)).cast("date").alias("day"), "*")


def topology_audit(spark, tables_dir) -> DataFrame:
    """Fiber nodes with an inconsistent CMTS node map."""
    return TP.topology_audit(_t(spark, tables_dir).channel_to_cmts_fiber_node)


def node_channel_sets(spark, tables_dir) -> DataFrame:
    """Sorted channel set per fiber node and CMTS."""
    return TP.node_channel_sets(_t(spark, tables_dir).channel_to_cmts_fiber_node)


def node_health_history(
    spark, tables_dir, first=FIRST_DAY, last=LAST_DAY, out_dir: str | None = None, at_once: int = 14,
) -> DataFrame:
    """Node ranking for every day of a range, one partition per day under ``out_dir``.

    ``at_once`` days share a job; a run that is stopped keeps those of finished jobs.
    """
    out_dir = out_dir or run_folder(spark, "node_health_history")
    tables = _t(spark, tables_dir)

    def build(days):
        ranking = PH.node_health_range(tables, min(days), max(days))
        return ranking.where(F.col("ptime").isin(*[F.lit(d).cast("date") for d in days]))

    return write_by_period(spark, build, PH.days_between(first, last), "ptime", out_dir, at_once)


def node_signal_summary(spark, tables_dir, day=DAY) -> DataFrame:
    """SNR, transmit power and status shares per fiber node."""
    t = _t(spark, tables_dir)
    statuses = H.channel_health_status(H.day_facts(t.cm_scq_up_day_facts, day))
    return H.node_signal_summary(statuses, t.channel_to_cmts_fiber_node)


def approx_node_snr_quantiles(spark, tables_dir, day=DAY) -> DataFrame:
    """Approximate low-end SNR per fiber node."""
    t = _t(spark, tables_dir)
    return H.approx_node_snr_quantiles(H.day_facts(t.cm_scq_up_day_facts, day),
                                       t.channel_to_cmts_fiber_node)


def daily_modem_churn(spark, tables_dir) -> DataFrame:
    """Modems appearing and disappearing per CMTS from day to day."""
    return H.daily_modem_churn(_t(spark, tables_dir).cm_scq_up_day_facts)


def reset_storms(spark, tables_dir) -> DataFrame:
    """Daily reboot load per CMTS."""
    return H.reset_storms(_t(spark, tables_dir).cm_status_day_facts)


def partial_service_modems(spark, tables_dir) -> DataFrame:
    """Modems in partial service per MAC domain and day."""
    return H.partial_service_modems(_t(spark, tables_dir).cm_scq_up_day_facts)


def repeat_critical_modems(spark, tables_dir, first="2026-01-19", days=7, min_days=3) -> DataFrame:
    """Modems Critical on several days of a week."""
    t = _t(spark, tables_dir)
    last = (dt.date.fromisoformat(first) + dt.timedelta(days=days - 1)).isoformat()
    classified = H.classified_modems(t.cm_scq_up_day_facts, t.cm_status_day_facts, first, last)
    return H.repeat_critical_modems(classified, min_days)


def cmts_health_rollup(spark, tables_dir, day=DAY) -> DataFrame:
    """Daily category totals and mean node health per CMTS."""
    return H.cmts_health_rollup(PH.node_health_report(_t(spark, tables_dir), day))


def node_health_trend(spark, tables_dir, first=FIRST_DAY, last=LAST_DAY) -> DataFrame:
    """Day-over-day change of each node's score and priority."""
    return H.node_health_trend(PH.node_health_range(_t(spark, tables_dir), first, last))


def persistent_attention_nodes(spark, tables_dir, first=FIRST_DAY, last=LAST_DAY, k=10, min_days=3) -> DataFrame:
    """Nodes among the day's top-k priorities on many days."""
    return H.persistent_attention_nodes(PH.node_health_range(_t(spark, tables_dir), first, last),
                                        k, min_days)


def fault_localization(spark, tables_dir, day=DAY, min_modems=5, min_share=0.25) -> DataFrame:
    """Plant fault or home fault, for every modem with critical errors on a day."""
    from cablescope.operators.faults import fault_localization as localized

    t = _t(spark, tables_dir)
    return localized(t.cm_scq_up_day_facts, t.channel_to_cmts_fiber_node, day, min_modems, min_share)


def load_error_correlation(spark, tables_dir, min_days=3) -> DataFrame:
    """Whether signal errors rise with load, per upstream service group."""
    from cablescope.operators.faults import load_error_correlation as correlated

    t = _t(spark, tables_dir)
    return correlated(t.up_sg_util_facts, t.cm_scq_up_day_facts, t.up_channel_config, min_days)


def plant_priority_report(spark, tables_dir, as_of=AS_OF) -> DataFrame:
    """Fiber nodes ranked by poor health and by upstream load together."""
    from cablescope.plans.priority import plant_priority_report as report

    return report(_t(spark, tables_dir), as_of)


def sampled_modem_days(spark, tables_dir, fraction=0.01, seed=0) -> DataFrame:
    """Reproducible sample of modem-days with all their readings."""
    return H.sampled_modem_days(_t(spark, tables_dir)("cm_scq_up_day_facts", nan_as_null=False), fraction, seed)


# ---- topology and quality ----------------------------------------------------------------

def fiber_node_segments(spark, tables_dir) -> DataFrame:
    """Plant segments: nodes linked through shared upstream channels."""
    return TP.fiber_node_segments(_t(spark, tables_dir).channel_to_cmts_fiber_node)


def topology_snapshot_diff(spark, tables_dir) -> DataFrame:
    """Mappings added or removed between consecutive physical snapshots."""
    return TP.topology_snapshot_diff(_t(spark, tables_dir).channel_to_phy_fiber_node)


def node_map_reconciliation(spark, tables_dir) -> DataFrame:
    """Mappings that only the physical or only the CMTS node map has, with the modems affected."""
    t = _t(spark, tables_dir)
    return TP.node_map_reconciliation(t.channel_to_phy_fiber_node, t.channel_to_cmts_fiber_node, I.latest_day(t.cm_scq_up_day_facts))


def channel_node_history(spark, tables_dir, out_dir: str | None = None) -> DataFrame:
    """Validity intervals of every channel-to-node mapping, kept in a history under ``out_dir``.

    Snapshots may arrive late or again; only the CMTSs that they change are worked out anew.
    """
    from cablescope.plans.histories import merge_history

    phy = _t(spark, tables_dir).channel_to_phy_fiber_node
    folder = f"{out_dir or run_folder(spark, 'channel_node_history')}/history"
    return TP.validity(merge_history(phy, folder, TP.MAPPING[:1], TP.MAPPING[1:], "last_update_time"))


def modem_location_history(spark, tables_dir, out_dir: str | None = None) -> DataFrame:
    """Where each modem was served over time, kept in a history under ``out_dir``.

    Days may arrive late or again; only the modems that they change are worked out anew.
    """
    from cablescope.plans.histories import merge_history

    t = _t(spark, tables_dir)
    folder = f"{out_dir or run_folder(spark, 'modem_location_history')}/history"
    location = ["cmts_id", "cable_mac", "sg_id"]
    runs = merge_history(I.modem_locations(t.cm_scq_up_day_facts, t.up_channel_config), folder, ["cm_mac"], location, "ptime")
    return runs.select("cm_mac", *location, F.col("first").alias("first_day"), F.col("last").alias("last_day"),
                       F.size("times").cast("bigint").alias("days"), F.col("next").isNull().alias("is_current"))


def _split_samples(spark, tables_dir, out_dir: str) -> DataFrame:
    """Write clean samples, rejects and reject counts; returns the rejects.

    Every source checked is replaced, also where it has no such rows any more.
    """
    t = _t(spark, tables_dir)
    checked = stored(Q.validate_samples({
        name: t(name, nan_as_null=False) for name in ("up_sg_util_facts", "down_sg_util_facts")}), "checked-samples")

    def put(kind: str, rows: DataFrame) -> DataFrame:
        parts = []
        for source in ("up_sg_util_facts", "down_sg_util_facts"):
            part = replaced(rows.where(F.col("source") == source).drop("source"), f"{out_dir}/{kind}/source={source}")
            parts.append(part.withColumn("source", F.lit(source)).select(*rows.columns))
        return parts[0].unionByName(parts[1])

    put("clean", Q.clean_samples(checked))
    rejects = put("quarantine", Q.sample_rejects(checked))
    Q.reject_counts(rejects).write.mode("overwrite").parquet(f"{out_dir}/reject_counts")
    return rejects


def sample_validation(spark, tables_dir, out_dir: str | None = None) -> DataFrame:
    """Rejected utilization samples with the reason; clean, rejected and counted rows are stored."""
    return _split_samples(spark, tables_dir, out_dir or run_folder(spark, "sample_validation"))


def report_delivery(spark, tables_dir, service, day=DAY, as_of=AS_OF, out_dir: str | None = None) -> DataFrame:
    """Send the documents of the daily health and the weekly capacity report to a search service.

    Returns what became of each document. Those refused are written with the
    service's reason to ``refused`` under ``out_dir``. ``service`` is described
    in ``sinks.delivery``.
    """
    from cablescope.sinks.delivery import deliver
    from cablescope.sinks.documents import to_documents

    t, start = _t(spark, tables_dir), C.report_period(as_of)[0]
    keys = T.StructType([T.StructField(c, T.IntegerType() if c == "sg_id" else T.StringType())
                         for c in ("fiber_node", "cmts_id", "cable_mac", "sg_id", "hub_id", "hub_id_ds")])
    health = PH.health_documents(PH.node_health_range(t, day)).drop("day")
    nothing = F.lit(None)
    health = health.withColumn("key", F.struct("FIBER_NODE", "CMTS_ID", nothing, nothing, nothing, nothing).cast(keys))
    report = capacity_report(spark, t, as_of).withColumn("key", F.struct(*keys.names).cast(keys))
    parts = [to_documents(docs, keep=["key"]).withColumn("feed", F.lit(feed))
             for feed, docs in (("health", health), ("capacity", C.capacity_documents(report, start, keep=["key"])))]
    sent = deliver(parts[0].unionByName(parts[1]), service).select("feed", "key.*", "reason")
    folder = f"{out_dir or run_folder(spark, 'report_delivery')}/refused"
    sent.where("reason IS NOT NULL").write.mode("overwrite").parquet(folder)
    return sent.select("feed", *keys.names, F.when(F.col("reason").isNull(), "stored").otherwise("refused").alias("status"))


def report_readiness(spark, tables_dir, day=DAY) -> DataFrame:
    """CMTSs with no data or too little for the day, in each fact table."""
    from cablescope.schemas import TABLES

    t = _t(spark, tables_dir)
    facts = ("up_sg_util_facts", "down_sg_util_facts", "up_util_facts", "cm_scq_up_day_facts", "cm_data_day_facts", "cm_status_day_facts")
    return Q.report_readiness({name: (TABLES[name].time_column, t(name, nan_as_null=False)) for name in facts}, day)


def duplicate_row_audit(spark, tables_dir) -> DataFrame:
    """Exact repeated rows per telemetry table."""
    from cablescope.schemas import TABLES

    t = _t(spark, tables_dir)
    return Q.duplicate_row_audit({name: t(name, nan_as_null=False) for name in TABLES})


def downstream_feed(spark, tables_dir, minutes=14) -> DataFrame:
    """Documents for the downstream samples of the newest 14 minutes."""
    return _downstream_feed(_t(spark, tables_dir).down_sg_util_facts, minutes)


# ---- landing, validation and streams ------------------------------------------------------

def load_source_tables(spark, tables_dir, out_dir: str | None = None, run: str | None = None) -> DataFrame:
    """Land the eleven tables typed and day-partitioned; per (table, day) statistics."""
    from cablescope.sources.landing import load_source_tables as land

    return land(spark, tables_dir, out_dir or run_folder(spark, "landing"), run=run)


def load_text_extracts(spark, extracts_dir, out_dir: str | None = None, run: str | None = None) -> DataFrame:
    """Land the eleven tables from headed text extracts (``<name>.csv``); the rows that do not fit their types."""
    from cablescope.sources.landing import load_text_extracts as land

    return land(spark, extracts_dir, out_dir or run_folder(spark, "landing"), run=run)


def validate_and_split_samples(spark, tables_dir, out_dir: str | None = None) -> DataFrame:
    """Write clean samples and quarantined rejects; return counts per source and reason."""
    return Q.reject_counts(_split_samples(spark, tables_dir, out_dir or run_folder(spark, "sample_validation")))


def upstream_hourly_peaks_stream(spark, tables_dir, lateness="2 hours", out_dir: str | None = None) -> DataFrame:
    """Streaming hourly peaks per service group, each hour emitted once when final."""
    from cablescope.streaming.hourly import read_output, run_hourly_peaks

    out_dir = out_dir or run_folder(spark, "hourly_peaks_stream")
    run_hourly_peaks(spark, tables_dir, out_dir, lateness=lateness)
    return read_output(spark, out_dir, "peaks")


def sg_threshold_alerts_stream(
    spark, tables_dir, threshold=80.0, lateness="2 hours", out_dir: str | None = None,
) -> DataFrame:
    """Streaming alerts, one per service group and hour whose final peak exceeds the threshold."""
    from cablescope.streaming.hourly import read_output, run_hourly_peaks

    out_dir = out_dir or run_folder(spark, "threshold_alerts_stream")
    run_hourly_peaks(spark, tables_dir, out_dir, lateness=lateness, threshold=threshold)
    return read_output(spark, out_dir, "alerts")


def latest_downstream_state(spark, tables_dir, out_dir: str | None = None) -> DataFrame:
    """Latest downstream sample per MAC domain, merged batch by batch into a state table."""
    from cablescope.streaming.latest_state import run_latest_state

    return run_latest_state(spark, tables_dir, out_dir or run_folder(spark, "latest_downstream_state"))


def downstream_feed_stream(spark, tables_dir, out_dir: str | None = None) -> DataFrame:
    """Streaming downstream feed: documents of new samples, once per sample key."""
    from cablescope.streaming.feed import run_downstream_feed

    out_dir = out_dir or run_folder(spark, "downstream_feed_stream")
    run_downstream_feed(spark, tables_dir, out_dir)
    return spark.read.text(f"{out_dir}/documents").select(
        F.get_json_object("value", "$._id").alias("doc_id"),
        F.get_json_object("value", "$.document").alias("document"))


# ---- models ------------------------------------------------------------------------------

def sg_load_clusters(spark, tables_dir, k=4, seed=7) -> DataFrame:
    """Service groups clustered by the shape of their hour-of-week load."""
    from cablescope.operators.profiles import sg_load_clusters as clusters

    return clusters(_t(spark, tables_dir).up_sg_util_facts, k, seed)


def modem_degradation_risk(spark, tables_dir, day=LAST_DAY, history_days=28) -> DataFrame:
    """Risk per modem of turning Critical or Offline the day after ``day``."""
    from cablescope.operators.risk import modem_degradation_risk as risk

    t = _t(spark, tables_dir)
    return risk(t.cm_scq_up_day_facts, t.cm_status_day_facts, day, history_days)


def daily_health_run(spark, tables_dir, day=DAY, out_dir: str | None = None) -> DataFrame:
    """The whole daily health job: ranking, documents, topology audit and run metrics.

    Writes all four under ``out_dir`` (the audit never stops the run) and
    returns the ranking as stored.
    """
    return PH.run_daily_health(spark, tables_dir, day, out_dir or run_folder(spark, "daily_health"))
