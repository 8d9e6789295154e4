"""Restarts, replays and split invariance of the stateful jobs."""

from __future__ import annotations

import glob
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cablescope import jobs
from cablescope.operators import topology as TP
from cablescope.operators import utilization as U
from cablescope.sources.tables import read_table
from cablescope.streaming.hourly import read_output, run_hourly_peaks
from cablescope.streaming.latest_state import read_state, run_latest_state
from tests.compare import _close

KEY = ["hub_id", "cmts_id", "cable_mac", "sg_id", "hour_start"]


def split_table(src_dir: str, name: str, dest: str, parts: int, upto: int | None = None) -> None:
    """Write the table as ``parts`` files in its row order; only the first ``upto`` are written."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    folder = os.path.join(dest, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in range(parts if upto is None else upto):
        path = os.path.join(folder, f"part-{i:05d}.parquet")
        if not os.path.exists(path):
            pq.write_table(table.slice(i * step, step), path)
            os.utime(path, (1_700_000_000 + i * 60, 1_700_000_000 + i * 60))


def rows(df, cols):
    """Rows as tuples in a fixed order (NULLs sort last)."""
    return sorted((tuple(r[c] for c in cols) for r in df.collect()),
                  key=lambda t: tuple((v is None, str(v)) for v in t))


def test_hourly_stream_restart_equals_single_run(spark, sf001, workdir):
    src = os.path.join(workdir, "src")
    split_table(sf001, "up_sg_util_facts", src, 4, upto=2)
    out = os.path.join(workdir, "restarted")
    run_hourly_peaks(spark, src, out, close_input=False, max_files_per_trigger=1)
    split_table(sf001, "up_sg_util_facts", src, 4)
    run_hourly_peaks(spark, src, out, close_input=True, max_files_per_trigger=1)
    once = os.path.join(workdir, "once")
    run_hourly_peaks(spark, src, once, close_input=True, max_files_per_trigger=1)

    cols = KEY + ["peak_util"]
    restarted = read_output(spark, out, "peaks")
    assert restarted.count() == restarted.select(*KEY).distinct().count()
    assert rows(restarted, cols) == rows(read_output(spark, once, "peaks"), cols)
    alerts = read_output(spark, out, "alerts")
    assert alerts.count() == alerts.select(*KEY).distinct().count()
    assert rows(alerts, cols) == rows(restarted.where(F.col("peak_util") > 80), cols)

    # group-hours without a late row equal the batch hourly peaks
    pdf = pq.read_table(os.path.join(sf001, "up_sg_util_facts.parquet")).to_pandas()
    seen_max = pdf["start_time"].cummax().shift(1)
    late = pdf[pdf["start_time"] < seen_max - __import__("pandas").Timedelta(hours=2)]
    late_hours = {(r.hub_id, r.cmts_id, r.cable_mac, r.sg_id, r.start_time.floor("h").to_pydatetime())
                  for r in late.itertuples()}
    batch = U.hourly_peaks(read_table(spark, sf001, "up_sg_util_facts"), U.UPSTREAM_GROUP).where(
        F.col("hour_start").isNotNull())
    streamed = {r[:5]: r[5] for r in rows(restarted, cols)}
    for r in batch.collect():
        key = (r.hub_id, r.cmts_id, r.cable_mac, r.sg_id, r.hour_start)
        if key not in late_hours:
            assert key in streamed and streamed[key] == r.peak_util


def test_latest_state_ignores_batch_split_and_replay(spark, sf001, workdir):
    src = os.path.join(workdir, "src")
    split_table(sf001, "down_sg_util_facts", src, 5)
    split_state = run_latest_state(spark, src, os.path.join(workdir, "a"), max_files_per_trigger=1)
    whole = jobs.latest_downstream_state(spark, sf001, os.path.join(workdir, "b"))
    cols = ["hub_id", "cmts_id", "cable_mac", "last_time", "last_util", "samples"]
    assert rows(split_state, cols) == rows(whole, cols)
    # replaying the same input with the same checkpoint changes nothing
    again = run_latest_state(spark, src, os.path.join(workdir, "a"), max_files_per_trigger=1)
    assert rows(again, cols) == rows(split_state, cols)
    assert rows(read_state(spark, os.path.join(workdir, "a")), cols) == rows(whole, cols)


def test_capacity_history_resumes_and_matches_single_week(spark, sf0001, workdir):
    out = os.path.join(workdir, "capacity")
    first = ["2026-01-26 06:00:00", "2026-02-02 06:00:00"]
    jobs.capacity_history(spark, sf0001, first, out_dir=out).count()
    before = {p: os.path.getmtime(p) for p in glob.glob(f"{out}/period_start=*/*.parquet")}
    allw = ["2026-01-12 06:00:00", "2026-01-19 06:00:00"] + first
    hist = jobs.capacity_history(spark, sf0001, allw, out_dir=out)
    after = {p: os.path.getmtime(p) for p in before}
    assert before == after
    assert sorted(str(r[0]) for r in hist.select("period_start").distinct().collect()) == [
        "2026-01-05", "2026-01-12", "2026-01-19", "2026-01-26"]
    week = hist.where(F.col("period_start") == "2026-01-26").drop("period_start")
    single = jobs.capacity_report(spark, sf0001, "2026-02-02 06:00:00")
    a, b = rows(week, single.columns), rows(single, single.columns)
    assert len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))


def test_node_health_history_equals_daily_runs(spark, sf001, workdir):
    hist = jobs.node_health_history(spark, sf001, "2026-01-24", "2026-01-25",
                                    out_dir=os.path.join(workdir, "nh"))
    for day in ("2026-01-24", "2026-01-25"):
        daily = jobs.node_health_report(spark, sf001, day)
        part = hist.where(F.col("ptime") == day).drop("ptime")
        assert rows(part, daily.columns) == rows(daily, daily.columns)


def test_landing_rerun_and_resume(spark, sf0001, workdir):
    out = os.path.join(workdir, "landed")
    cols = ["table_name", "day", "row_count", "nan_nulled"]
    stats = jobs.load_source_tables(spark, sf0001, out)
    first = rows(stats, cols)
    total = {r[0]: r[1] for r in stats.groupBy("table_name").agg(F.sum("row_count")).collect()}
    for name, n in total.items():
        assert n == pq.read_metadata(os.path.join(sf0001, f"{name}.parquet")).num_rows
        assert spark.read.parquet(os.path.join(out, name)).count() == n
    again = jobs.load_source_tables(spark, sf0001, out)
    assert rows(again, cols) == first
    named = jobs.load_source_tables(spark, sf0001, out, run="monday")
    assert rows(named, cols) == first
    # The same run skips what it has landed; the next one takes rows that came since.
    more = tempfile.mkdtemp(dir=workdir)
    for name in total:
        table = spark.read.parquet(os.path.join(sf0001, f"{name}.parquet"))
        (table.unionByName(table.limit(2)) if name == "cm_attributes" else table).write.parquet(f"{more}/{name}.parquet")
    assert rows(jobs.load_source_tables(spark, more, out, run="monday"), cols) == first
    later = jobs.load_source_tables(spark, more, out, run="tuesday").where("table_name = 'cm_attributes'").first()
    assert later.row_count == total["cm_attributes"] + 2


def test_snapshots_merged_in_any_order_equal_batch_history(spark, odd, sf001, workdir):
    for number, folder in enumerate((sf001, odd)):
        phy = read_table(spark, folder, "channel_to_phy_fiber_node")
        times = sorted(r[0] for r in phy.select("last_update_time").where(
            F.col("last_update_time").isNotNull()).distinct().collect())
        batch = TP.channel_node_history(phy)
        out = os.path.join(workdir, f"history-{number}")
        # The second snapshot lands last, after newer ones; the last one is replayed.
        for k, part in enumerate(([times[0], *times[2:]], times[1:2], times[-1:])):
            phy.where(F.col("last_update_time").isin(part)).write.parquet(f"{out}/in-{k}/channel_to_phy_fiber_node.parquet")
            history = jobs.channel_node_history(spark, f"{out}/in-{k}", out_dir=out)
        assert rows(history, batch.columns) == rows(batch, batch.columns)


def test_channel_history_job_merges_incrementally(spark, sf001, workdir):
    out = os.path.join(workdir, "history")
    first = jobs.channel_node_history(spark, sf001, out_dir=out)
    cols = first.columns
    expected = rows(TP.channel_node_history(read_table(spark, sf001, "channel_to_phy_fiber_node")), cols)
    assert rows(first, cols) == expected
    versions = sorted(os.listdir(os.path.join(out, "history")))
    again = jobs.channel_node_history(spark, sf001, out_dir=out)
    assert rows(again, cols) == expected
    assert sorted(os.listdir(os.path.join(out, "history"))) == versions


def test_landed_tables_prune_day_partitions(spark, sf001, workdir):
    import io
    from contextlib import redirect_stdout

    from cablescope.plans import health as PH
    from cablescope.sources.tables import Tables

    landed = os.path.join(workdir, "landed")
    jobs.load_source_tables(spark, sf001, landed).collect()
    from_files = PH.node_health_report(Tables(spark, sf001), "2026-01-25")
    from_landed = PH.node_health_report(Tables(spark, landed, layout="landed"), "2026-01-25")
    assert rows(from_landed, from_files.columns) == rows(from_files, from_files.columns)
    buf = io.StringIO()
    with redirect_stdout(buf):
        jobs.node_category_counts(spark, Tables(spark, landed, layout="landed")).explain(mode="formatted")
    assert "PartitionFilters: [isnotnull(day" in buf.getvalue()
    mix = jobs.I.modem_profile_mix(jobs.I.latest_day(Tables(spark, landed, layout="landed").cm_data_day_facts))
    assert rows(mix, mix.columns) == rows(jobs.modem_profile_mix(spark, sf001), mix.columns)
    # Samples: a week's report opens the week's days only, and gives what it gives from files.
    tables = Tables(spark, landed, layout="landed")
    for report in (jobs.upstream_utilization, jobs.capacity_report):
        assert rows(report(spark, tables), report(spark, sf001).columns) == rows(report(spark, sf001), report(spark, sf001).columns)
    buf = io.StringIO()
    with redirect_stdout(buf):
        jobs.upstream_utilization(spark, tables).explain(mode="formatted")
    assert "(day#" in buf.getvalue().split("PartitionFilters: ")[1].split("\n")[0] and "2026-01-19" in buf.getvalue()
    days = glob.glob(f"{landed}/up_sg_util_facts/day=*")
    assert len(glob.glob(f"{landed}/up_sg_util_facts/day=*/*.parquet")) == len(days) > 1


def test_capacity_history_bounds_reach_the_scans(spark, sf0001):
    import io
    from contextlib import redirect_stdout

    from cablescope.plans.capacity import capacity_history
    from cablescope.sources.tables import Tables

    buf = io.StringIO()
    with redirect_stdout(buf):
        capacity_history(Tables(spark, sf0001), ["2026-01-26 06:00:00", "2026-02-02 06:00:00"]).explain(mode="formatted")
    scans = [s for s in buf.getvalue().split("\n\n") if "PushedFilters" in s]
    for name, column in (("up_sg_util_facts", "start_time"), ("down_sg_util_facts", "start_time"), ("up_util_facts", "ptime")):
        read = [s for s in scans if f"/{name}.parquet" in s]
        assert read and all(f"GreaterThanOrEqual({column}" in s and f"LessThanOrEqual({column}" in s for s in read)
    for name in ("cm_scq_up_day_facts", "cm_data_day_facts"):
        read = [s for s in scans if f"/{name}.parquet" in s]
        assert read and all("LessThanOrEqual(ptime" in s for s in read)


def test_capacity_documents_replace_their_week(spark, sf0001, workdir):
    for _ in range(2):
        docs = jobs.capacity_documents(spark, sf0001, out_dir=workdir)
        written = spark.read.text(f"{workdir}/capacity_documents/week=2026-01-19")
        ids = written.select(F.get_json_object("value", "$._id").alias("doc_id"))
        assert rows(ids, ["doc_id"]) == rows(docs, ["doc_id"]) and docs.count() > 0


def test_days_merged_in_any_order_equal_one_load(spark, odd, workdir):
    whole = jobs.modem_location_history(spark, odd, out_dir=f"{workdir}/whole")
    readings = spark.read.parquet(f"{odd}/cm_scq_up_day_facts.parquet")
    config = spark.read.parquet(f"{odd}/up_channel_config.parquet")
    late = F.dayofmonth("ptime") % 3 == 0
    for k, part in enumerate((readings.where(~late), readings.where(late), readings.where("ptime = '2026-01-12'"))):
        part.write.parquet(f"{workdir}/in-{k}/cm_scq_up_day_facts.parquet")
        config.write.parquet(f"{workdir}/in-{k}/up_channel_config.parquet")
        before = {p: os.path.getmtime(p) for p in glob.glob(f"{workdir}/parts/history/bucket=*/*.parquet")}
        history = jobs.modem_location_history(spark, f"{workdir}/in-{k}", out_dir=f"{workdir}/parts")
    assert rows(history, whole.columns) == rows(whole, whole.columns)
    assert before == {p: os.path.getmtime(p) for p in before}  # a day that comes again changes nothing


def test_late_days_rewrite_only_their_owners(spark, workdir):
    from cablescope.plans.histories import merge_history

    df = spark.range(500).selectExpr("concat('m', id % 50) AS owner", "id % 3 AS item", "date_add(date'2026-01-01', CAST(id div 50 AS int)) AS day")
    merge_history(df.where("day <> '2026-01-04'"), f"{workdir}/h", ["owner"], ["item"], "day").count()
    before = {p: os.path.getmtime(p) for p in glob.glob(f"{workdir}/h/bucket=*/*.parquet")}
    merge_history(df.where("day = '2026-01-04' AND owner = 'm7'"), f"{workdir}/h", ["owner"], ["item"], "day").count()
    assert sum(not os.path.exists(p) for p in before) == 1
    merged = merge_history(df, f"{workdir}/h", ["owner"], ["item"], "day")
    once = merge_history(df, f"{workdir}/once", ["owner"], ["item"], "day")
    assert merged.exceptAll(once).isEmpty() and once.exceptAll(merged).isEmpty()


def test_stopped_history_keeps_finished_periods(spark, workdir):
    from cablescope.plans.partitioned import write_by_period

    asked = []

    def build(periods):
        asked.append(list(periods))
        if "3" in periods and len(asked) < 3:
            raise RuntimeError("stopped")
        return spark.createDataFrame([(p, p * 2) for p in periods], "period string, v string")

    with pytest.raises(RuntimeError):
        write_by_period(spark, build, list("12345"), "period", f"{workdir}/h", at_once=2)
    done = write_by_period(spark, build, list("12345"), "period", f"{workdir}/h", at_once=2)
    assert asked == [["1", "2"], ["3", "4"], ["3", "4"], ["5"]]
    assert sorted(tuple(r) for r in done.collect()) == [(p, p * 2) for p in "12345"]


def test_untimed_samples_are_kept_once(spark, odd, workdir):
    missing = read_table(spark, odd, "up_sg_util_facts").where("start_time IS NULL")
    src = f"{workdir}/in"
    for upto in (2, 4):  # stopped halfway, then continued
        split_table(odd, "up_sg_util_facts", src, 4, upto=upto)
        run_hourly_peaks(spark, src, f"{workdir}/out", close_input=upto == 4)
    kept = spark.read.parquet(f"{workdir}/out/untimed")
    assert rows(kept, missing.columns) == rows(missing, missing.columns) and missing.count() > 0
