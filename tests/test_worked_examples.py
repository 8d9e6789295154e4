"""Hand-worked cases with expected values derived by hand from the report rules."""

from __future__ import annotations

import datetime as dt

import pytest

from cablescope.functions.expressions import truncate_to_int
from cablescope.operators import health as H
from cablescope.operators import inventory as I
from cablescope.operators import utilization as U
from cablescope.operators.filters import latest_window
from cablescope.schemas import TABLES

DAY = dt.date(2026, 1, 25)


def frame(spark, name, rows):
    return spark.createDataFrame(rows, TABLES[name].schema)


def reading(mac, channel, cer, ccer, partial="none(0)", cmts="C1", tx=40.0):
    return (DAY, "hub0", cmts, "mac0", mac, channel, cer, ccer, 35.0, tx, partial)


@pytest.fixture()
def health_inputs(spark):
    readings = [
        reading("m1", "us0", 1.5, 0.0),
        reading("m2", "us0", 0.0, 0.0, None),          # missing partial service counts as present
        reading("m3", "us0", 1.0, 50.0),               # limits are strict: Warning, not Critical
        reading("m4", "us0", 0.25, 5.0),               # exactly at the warning limits: Good
        reading("m5", "us1", 0.3, None),
        reading("m6", "us1", 2.0, 0.0),                # offline overrides a critical channel
        reading("m7", "us2", 0.0, 0.0),                # offline overrides resets
        reading("m8", "us0", 2.0, 0.0),                # no status row: reaches no node
        reading("m1", "us0", 1.5, 0.0),                # exact repeat, removed
    ] + [reading("m9", "us0", 2.0, 0.0, tx=float(i)) for i in range(9)]  # nine distinct rows: clone
    status = [
        (DAY, "m1", "C1", 5, 0), (DAY, "m2", "C1", 5, 0), (DAY, "m3", "C1", 5, 3),
        (DAY, "m4", "C1", 5, 0), (DAY, "m5", "C1", 5, 0), (DAY, "m6", "C1", 0, 0),
        (DAY, "m7", "C1", 0, 9), (DAY, "m9", "C1", 5, 0), (DAY, "m4", "C1", 5, 0),
    ]
    node_map = [("C1", "us0", "A"), ("C1", "us1", "B"), ("C1", "us2", "C"), ("C1", "us2", "C")]
    return (frame(spark, "cm_scq_up_day_facts", readings),
            frame(spark, "cm_status_day_facts", status),
            frame(spark, "channel_to_cmts_fiber_node", node_map))


def test_node_health_worked_example(health_inputs):
    readings, status, node_map = health_inputs
    report = H.node_health(readings, status, node_map, DAY).orderBy("attention_priority").collect()
    got = [(r.fiber_node, r.good, r.warning, r.critical, r.offline, r.total_modems,
            r.node_size_amplified, r.health_score, r.attention_priority) for r in report]
    assert got == [
        ("A", 1, 1, 2, 0, 4, 3.0, 48.75, 1),
        ("B", 0, 1, 0, 1, 2, 0.5, 80.0, 2),
        ("C", 0, 0, 0, 1, 1, 0.0, 100.0, 3),
    ]


def test_classification_details(health_inputs):
    readings, status, _ = health_inputs
    rows = {r.cm_mac: r for r in H.classified_modems(readings, status, DAY).collect()}
    assert {m: rows[m].category for m in rows} == {
        "m1": "Critical", "m2": "Critical", "m3": "Warning", "m4": "Good", "m5": "Warning",
        "m6": "Offline", "m7": "Offline", "m8": "Critical"}
    assert rows["m8"].cmts_id is None and rows["m2"].partial_service == "Present"
    clones = H.cloned_modems(H.day_facts(readings, DAY)).collect()
    assert [(c.cm_mac, c.row_count, c.cmts_count) for c in clones] == [("m9", 9, 1)]


def test_empty_day_gives_empty_typed_result(health_inputs):
    readings, status, node_map = health_inputs
    report = H.node_health(readings, status, node_map, "2026-01-24")
    assert report.count() == 0
    assert "health_score" in report.columns


def sample(spark, rows):
    return frame(spark, "up_sg_util_facts", [
        ("h1", "C1", "mac1", 1, dt.datetime(2026, 1, 25, hh, mm), v) for hh, mm, v in rows])


def test_utilization_worked_example(spark):
    samples = sample(spark, [(10, 0, 70.0), (10, 15, 90.0), (11, 0, 80.0), (12, 0, 69.7),
                             (13, 0, None)])
    row = U.upstream_utilization(samples, "2026-01-26 06:00:00").collect()[0]
    assert row.us_max_util == 90.0 and row.us_above_thresh == 1 and row.us_total_count == 3
    assert row.us_avg_util == pytest.approx(79.9)
    assert row.iso_time_s == "2026-01-25T13:00:00Z"
    doc = U.upstream_utilization(samples, "2026-01-26 06:00:00").select(
        truncate_to_int("us_avg_util").alias("v")).collect()[0]
    assert doc.v == 79


def test_trailing_window_includes_both_ends(spark):
    samples = sample(spark, [(6, 0, 10.0)]).union(frame(spark, "up_sg_util_facts", [
        ("h1", "C1", "mac1", 1, dt.datetime(2026, 1, 19, 6, 0), 20.0),
        ("h1", "C1", "mac1", 1, dt.datetime(2026, 1, 19, 5, 59, 59), 99.0),
        ("h1", "C1", "mac1", 1, dt.datetime(2026, 1, 26, 6, 0, 0, 1), 99.0)]))
    row = U.upstream_utilization(samples, "2026-01-26 06:00:00").collect()[0]
    assert row.us_max_util == 20.0 and row.us_total_count == 2


def test_modem_counts_example(spark):
    config = frame(spark, "up_channel_config", [
        ("C1", "mac1", 1, "u1a"), ("C1", "mac1", 1, "u1b"), ("C1", "mac1", 2, "u2a"),
        ("C1", "mac1", 3, "u3a"), ("C1", "mac1", 3, "u3a")])
    readings = frame(spark, "cm_scq_up_day_facts", [
        (DAY, "h", "C1", "mac1", "a", "u1a", 0.0, 0.0, 30.0, 40.0, "none(0)"),
        (DAY, "h", "C1", "mac1", "a", "u1b", 0.0, 0.0, 30.0, 40.0, "none(0)"),
        (DAY, "h", "C1", "mac1", "a", "u2a", 0.0, 0.0, 30.0, 40.0, "none(0)"),
        (DAY, "h", "C1", "mac1", "b", "u1a", 0.0, 0.0, 30.0, 40.0, "none(0)"),
        (DAY, "h", "C1", "", "c", "u1a", 0.0, 0.0, 30.0, 40.0, "none(0)"),      # '' MAC domain: dropped
        (DAY - dt.timedelta(days=1), "h", "C1", "mac1", "d", "u1a", 0.0, 0.0, 30.0, 40.0, "none(0)"),
    ])
    attributes = frame(spark, "cm_attributes", [("a", "docsis30"), ("A", "docsis31")])
    counts = I.modem_counts(I.latest_day(readings), config, attributes)
    got = sorted((r.sg_id, r.us_cm_count, r.docsis30_cm_count, r.docsis31_cm_count, r.sg_size)
                 for r in counts.collect())
    assert got == [(1, 2, 1, 0, 3), (2, 1, 1, 0, 3)]
    ds = I.downstream_modem_count(counts).collect()
    assert [(r.cmts_id, r.cable_mac, r.ds_cm_count) for r in ds] == [("C1", "mac1", 3)]


def test_feed_window_bounds(spark):
    rows = [("h1", "C1", "mac1", dt.datetime(2026, 1, 25, 12, 0, 0), 50.0),
            ("h1", "C1", "mac1", dt.datetime(2026, 1, 25, 11, 46, 0), 40.0),
            ("h1", "C1", "mac1", dt.datetime(2026, 1, 25, 11, 45, 59), 30.0)]
    samples = frame(spark, "down_sg_util_facts", rows)
    kept = sorted(r.start_time for r in latest_window(samples, 14).collect())
    assert kept == [dt.datetime(2026, 1, 25, 11, 46), dt.datetime(2026, 1, 25, 12, 0)]


def test_group_label_is_null_with_a_null_part(spark):
    from cablescope.functions.expressions import group_label

    df = spark.createDataFrame([("C1", "mac1"), ("C1", None)], "a string, b string")
    assert [r.g for r in df.select(group_label("a", "b").alias("g")).collect()] == ["C1 mac1", None]


def test_nan_reads_as_null(spark, workdir):
    raw = spark.createDataFrame(
        [("h", "C1", "m", 1, dt.datetime(2026, 1, 25, 1), float("nan")),
         ("h", "C1", "m", 1, dt.datetime(2026, 1, 25, 1, 15), 12.0)],
        "hub_id string, cmts_id string, cable_mac string, sg_id int, start_time timestamp_ntz, "
        "scqam_utilization double")
    raw.write.parquet(f"{workdir}/up_sg_util_facts.parquet")
    from cablescope.sources.tables import read_table

    df = read_table(spark, workdir, "up_sg_util_facts")
    assert sorted(r.scqam_utilization for r in df.collect() if r.scqam_utilization is not None) == [12.0]
    peak = U.hourly_peaks(df, U.UPSTREAM_GROUP).collect()[0]
    assert peak.peak_util == 12.0 and peak.sample_count == 2


def test_missing_column_fails(spark, workdir):
    spark.createDataFrame([("a",)], "macaddr string").write.parquet(f"{workdir}/cm_attributes.parquet")
    from cablescope.sources.tables import read_table

    with pytest.raises(ValueError, match="base_capability"):
        read_table(spark, workdir, "cm_attributes")


def test_status_rules_order(spark):
    summary = spark.createDataFrame(
        [("x", DAY, "Critical", "none(0)", "us0", 1.0), ("y", DAY, "Good", "Present", "us0", 1.0),
         ("z", DAY, "Good", "none(0)", "us0", 1.0)],
        "cm_mac string, ptime date, category string, partial_service string, channel_name string, "
        "tx_max double")
    status = frame(spark, "cm_status_day_facts", [(DAY, "x", "C1", 0, 9), (DAY, "y", "C1", None, None),
                                                  (DAY, "z", "C1", None, 4)])
    got = {r.cm_mac: r.category for r in H.classify(summary, status).collect()}
    assert got == {"x": "Offline", "y": "Critical", "z": "Critical"}


def test_capacity_documents_fill_defaults_only_when_asked(spark, sf0001):
    from cablescope import jobs
    from cablescope.plans import capacity as C

    report = jobs.capacity_report(spark, sf0001)
    plain = C.capacity_documents(report, "2026-01-19")
    filled = C.capacity_documents(report, "2026-01-19", {"ms_utilization": 0})
    assert plain.count() == filled.count() == report.where("fiber_node IS NOT NULL").count()
    assert filled.where("ms_utilization IS NULL").count() == 0
    assert plain.select("@timestamp").distinct().collect()[0][0] == "2026-01-20T00:00:00Z"


def test_weekly_average_ignores_partitioning(spark):
    rows = [(10 + i // 4, (i % 4) * 15, v) for i, v in enumerate([0.1, 0.2, 0.7, 80.3] * 30)]
    samples = sample(spark, [(h % 24, m, v) for h, m, v in rows])
    one = U.upstream_utilization(samples.coalesce(1), "2026-01-26 06:00:00").collect()
    many = U.upstream_utilization(samples.repartition(7), "2026-01-26 06:00:00").collect()
    assert [r.us_avg_util for r in one] == [r.us_avg_util for r in many]
