"""Untimed samples, flat trends, empty days, clock changes, late samples and replaced files.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cablescope import jobs
from cablescope.functions.expressions import hour_start, iso_timestamp, week_start
from cablescope.operators import utilization as U
from cablescope.schemas import TABLES
from cablescope.sources.tables import read_table
from tests.test_sinks_and_plans import _plan

MONDAY = dt.datetime(2026, 1, 5, 10)


def samples(spark, rows):
    return spark.createDataFrame([("h", "c", "m", sg, t, u) for sg, t, u in rows], TABLES["up_sg_util_facts"].schema)


def test_untimed_samples_are_in_no_week(spark):
    week = dt.timedelta(days=7)
    df = samples(spark, [(1, MONDAY, 90.0), (1, MONDAY + week, 95.0), (1, None, 99.0), (2, None, 99.0)])
    assert [(r.sg_id, r.longest_run, r.hot_weeks) for r in U.consecutive_hot_weeks(df).collect()] == [(1, 2, 2)]
    assert U.capacity_exhaustion_eta(df).count() == 0


def test_flat_trends_reach_no_week(spark):
    rows = []
    for sg in range(300):
        a, b = 40 + sg * 0.0937, 41 + sg * 0.0711
        rows += [(sg, MONDAY + dt.timedelta(days=7 * k), u) for k, u in enumerate((a, b, b, a))]
    rows += [(900, MONDAY + dt.timedelta(days=7 * k), 50.0 + 10 * k) for k in range(4)]
    rows += [(901, MONDAY + dt.timedelta(days=7 * k), 50.0 + 1e-5 * k) for k in range(4)]
    got = {r.sg_id: r.eta_week for r in U.capacity_exhaustion_eta(samples(spark, rows)).collect()}
    assert len(got) == 302 and {k: v for k, v in got.items() if v} == {900: dt.date(2026, 2, 9)}


def test_times_do_not_depend_on_the_session_zone(spark):
    times = ["2026-03-08 01:59:59.5", "2026-03-08 02:30:00", "2026-03-08 03:30:00", "2026-11-01 01:10:00"]
    df = spark.createDataFrame([(t,) for t in times], "t string").select(F.col("t").cast("timestamp_ntz").alias("t"))
    df = df.select(*[f("t").cast("string") for f in (hour_start, week_start, iso_timestamp)])
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert [tuple(r) for r in df.collect()] == [
                ("2026-03-08 01:00:00", "2026-03-02", "2026-03-08T01:59:59Z"), ("2026-03-08 02:00:00", "2026-03-02", "2026-03-08T02:30:00Z"),
                ("2026-03-08 03:00:00", "2026-03-02", "2026-03-08T03:30:00Z"), ("2026-11-01 01:00:00", "2026-10-26", "2026-11-01T01:10:00Z")]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_a_lost_column_fails(spark, sf0001, workdir):
    table = spark.read.parquet(f"{sf0001}/cm_attributes.parquet")
    table.write.parquet(f"{workdir}/cm_attributes.parquet")
    assert read_table(spark, workdir, "cm_attributes").count()
    table.drop("base_capability").write.mode("overwrite").parquet(f"{workdir}/cm_attributes.parquet")
    with pytest.raises(ValueError, match="base_capability"):
        read_table(spark, workdir, "cm_attributes")


def test_health_jobs_on_a_day_without_readings(spark, sf0001, workdir):
    for job in (jobs.daily_health_run, jobs.node_health_report, jobs.health_documents):
        assert job(spark, sf0001, day="2027-01-01", out_dir=workdir).count() == 0
    assert jobs.health_run_metrics(spark, sf0001, day="2027-01-01", out_dir=workdir).first().fact_rows == 0
    assert spark.read.parquet(f"{workdir}/run_metrics").count() == 1


def test_rejects_go_when_their_source_is_clean(spark, workdir):
    def put(name, rows):
        spark.createDataFrame(rows, TABLES[name].schema).write.mode("overwrite").parquet(f"{workdir}/in/{name}.parquet")

    put("up_sg_util_facts", [("h", "c", "m", 1, MONDAY, 5.0), ("h", None, "m", 1, MONDAY, 5.0)])
    put("down_sg_util_facts", [("h", "c", "m", MONDAY, 5.0)])
    out = f"{workdir}/out"
    assert jobs.sample_validation(spark, f"{workdir}/in", out_dir=out).count() == 1
    assert spark.read.parquet(f"{out}/clean").count() == 2 and spark.read.parquet(f"{out}/reject_counts").count() == 1
    put("up_sg_util_facts", [("h", "c", "m", 1, MONDAY, 5.0)])
    assert jobs.validate_and_split_samples(spark, f"{workdir}/in", out_dir=out).count() == 0


@pytest.mark.parametrize("files", [1, 4, 10])
def test_feed_publishes_every_sample_once(spark, sf0001, workdir, files):
    from cablescope.streaming.feed import run_downstream_feed

    table = spark.read.parquet(f"{sf0001}/down_sg_util_facts.parquet")
    table.repartition(files).write.parquet(f"{workdir}/in/down_sg_util_facts.parquet")  # late samples in every file
    run_downstream_feed(spark, f"{workdir}/in", f"{workdir}/out", max_files_per_trigger=1)
    ids = spark.read.text(f"{workdir}/out/documents").select(F.get_json_object("value", "$._id").alias("i"))
    wanted = table.select("hub_id", "cmts_id", "cable_mac", "start_time").distinct().count()
    assert ids.count() == ids.distinct().count() == wanted


def test_two_report_times_on_one_date(spark, sf0001):
    with pytest.raises(ValueError, match="one date"):
        jobs.capacity_history(spark, sf0001, ["2026-01-26 06:00:00", "2026-01-26 07:00:00"])


def test_history_scans_only_its_weeks(spark, sf0001):
    from cablescope.plans.capacity import capacity_history
    from cablescope.sources.tables import Tables

    plan = _plan(capacity_history(Tables(spark, sf0001), ["2026-01-19 06:00:00"]))
    assert plan.count("GreaterThanOrEqual(start_time,2026-01-12T06:00)") >= 2
    assert plan.count("LessThanOrEqual(start_time,2026-01-19T06:00)") >= 2


def test_documents_follow_their_day(spark, sf0001, workdir):
    day = jobs.health_documents(spark, sf0001, out_dir=workdir)
    for _ in range(2):
        jobs.health_documents(spark, sf0001, out_dir=workdir)
    assert os.path.isdir(f"{workdir}/health_documents")
    assert spark.read.text(f"{workdir}/health_documents").count() == day.count() > 0
