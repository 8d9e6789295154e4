"""Daily job side reports, the feed stream, CSV round trips and order independence."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cablescope.operators import health as H
from cablescope.plans.health import run_daily_health
from cablescope.schemas import TABLES
from cablescope.session import checkpoint_root, run_folder, side_by_side, stored, temporary_tables
from cablescope.streaming.feed import run_downstream_feed
from tests.test_restarts import rows, split_table


def test_daily_health_job_writes_ranking_documents_audit_and_metrics(spark, sf001, workdir):
    out = os.path.join(workdir, "daily")
    ranking = run_daily_health(spark, sf001, "2026-01-25", out)
    n = ranking.count()
    assert n > 0
    docs = [line for p in glob.glob(f"{out}/health_documents/**/part-*", recursive=True)
            for line in open(p).read().splitlines() if line]
    assert len(docs) == n
    assert spark.read.parquet(f"{out}/topology_audit").count() >= 1
    metrics = spark.read.parquet(f"{out}/run_metrics").collect()
    assert len(metrics) == 1 and metrics[0].classified_rows > 0
    again = run_daily_health(spark, sf001, "2026-01-25", out)
    assert again.count() == n
    assert spark.read.parquet(f"{out}/run_metrics").count() == 1


def test_daily_health_job_survives_a_failing_audit(spark, sf001, workdir, monkeypatch):
    import cablescope.plans.health as plan

    def broken(_node_map):
        raise RuntimeError("audit could not run")

    monkeypatch.setattr(plan, "topology_audit", broken)
    out = os.path.join(workdir, "daily")
    ranking = run_daily_health(spark, sf001, "2026-01-25", out)
    assert ranking.count() > 0
    errors = spark.read.json(f"{out}/topology_audit_errors").collect()
    assert "audit could not run" in errors[0].error
    assert spark.read.parquet(f"{out}/run_metrics").count() == 1


def test_tables_of_a_run_are_removed_and_no_others(spark):
    name = os.path.basename(run_folder(spark, "x"))
    earlier = stored(spark.range(3), name)
    with temporary_tables(spark):
        first, second = side_by_side(spark, [lambda: stored(earlier, name), lambda: stored(earlier, name)])
        kept = stored(first.union(second), name, keep=True)
    stored(kept, name)
    assert (earlier.count(), kept.count()) == (3, 6)
    assert len(os.listdir(f"{checkpoint_root(spark).removeprefix('file:')}/cablescope/{name}")) == 3


def test_feed_stream_replay_adds_no_duplicates(spark, sf001, workdir):
    src = os.path.join(workdir, "src")
    split_table(sf001, "down_sg_util_facts", src, 3, upto=2)
    out = os.path.join(workdir, "feed")
    run_downstream_feed(spark, src, out, max_files_per_trigger=1)
    split_table(sf001, "down_sg_util_facts", src, 3)
    run_downstream_feed(spark, src, out, max_files_per_trigger=1)
    run_downstream_feed(spark, src, out, max_files_per_trigger=1)
    lines = [json.loads(x) for p in glob.glob(f"{out}/documents/**/part-*", recursive=True)
             for x in open(p).read().splitlines() if x]
    ids = [d["_id"] for d in lines]
    assert len(ids) == len(set(ids))
    samples = spark.read.parquet(os.path.join(sf001, "down_sg_util_facts.parquet"))
    keys = samples.where(F.col("start_time").isNotNull()).select(
        "hub_id", "cmts_id", "cable_mac", "start_time").distinct().count()
    assert len(ids) <= keys


DAY = dt.date(2026, 1, 25)
BASE = [
    (DAY, "h", "C1", "m", f"cm{i % 23}", f"us{i % 5}", (i % 7) * 0.3, float(i % 11) * 6,
     30.0 + i % 4, 40.0 + i % 9, None if i % 13 == 0 else ("none(0)" if i % 17 else "partial"))
    for i in range(160)
] + [(DAY, "h", "C1", "m", "clone", "us1", 0.1, 1.0, 30.0, float(i), "none(0)") for i in range(9)]
STATUS = [(DAY, f"cm{i}", "C1", i % 3, i % 5) for i in range(23)] + [(DAY, "cm1", "C1", 1, 9)]
NODES = [("C1", f"us{i}", f"N{i % 3}") for i in range(5)] + [("C1", "us4", "N0")]


def _ranking(spark, readings, status, nodes, parts):
    r = spark.createDataFrame(readings, TABLES["cm_scq_up_day_facts"].schema).repartition(parts)
    s = spark.createDataFrame(status, TABLES["cm_status_day_facts"].schema).repartition(parts)
    n = spark.createDataFrame(nodes, TABLES["channel_to_cmts_fiber_node"].schema)
    return rows(H.node_health(r, s, n, DAY), H.REPORT_COLUMNS)


@settings(max_examples=4, deadline=None)
@given(seed=st.integers(0, 10_000), parts=st.integers(1, 6), repeat=st.integers(0, 20))
def test_ranking_ignores_order_partitioning_and_repeats(spark, seed, parts, repeat):
    expected = _ranking(spark, BASE, STATUS, NODES, 1)
    shuffled = BASE + BASE[:repeat]
    random.Random(seed).shuffle(shuffled)
    status = STATUS + STATUS[:repeat % 5]
    random.Random(seed + 1).shuffle(status)
    got = _ranking(spark, shuffled, status, NODES, parts)
    assert got == expected
    totals = [(r[2] + r[3] + r[4] + r[5], r[6]) for r in got]
    assert all(a == b for a, b in totals)
    assert sorted(r[-1] for r in got) == list(range(1, len(got) + 1))


def test_command_line_runs_a_report(spark, sf0001, workdir):
    from cablescope.__main__ import main

    out = os.path.join(workdir, "top")
    assert main(["run", "top_hot_service_groups", sf0001, out, "--param", "k=3"]) == 0
    written = spark.read.parquet(out)
    assert 0 < written.count() <= 3 and written.columns[0] == "rank"


def test_feed_batch_replay_replaces_its_own_output(spark, sf001, workdir):
    from cablescope.plans.feed import downstream_documents
    from cablescope.sinks.documents import write_documents
    from cablescope.sources.tables import read_table

    docs = downstream_documents(read_table(spark, sf001, "down_sg_util_facts").limit(50))
    target = os.path.join(workdir, "documents")
    for _ in range(2):
        write_documents(docs.withColumn("batch", F.lit(3)), target=target, partition_col="batch")
    write_documents(docs.withColumn("batch", F.lit(4)), target=target, partition_col="batch")
    lines = [x for p in glob.glob(f"{target}/**/part-*", recursive=True) for x in open(p).read().splitlines() if x]
    assert len(lines) == 100


def test_state_table_runs_continuously_on_a_trigger(spark, sf001, workdir):
    from cablescope.streaming.latest_state import read_state, run_latest_state

    src = os.path.join(workdir, "src")
    split_table(sf001, "down_sg_util_facts", src, 2, upto=1)
    out = os.path.join(workdir, "state")
    query = run_latest_state(spark, src, out, every="1 second")
    try:
        query.processAllAvailable()
        split_table(sf001, "down_sg_util_facts", src, 2)
        query.processAllAvailable()
    finally:
        query.stop()
    whole = read_state(spark, out)
    total = whole.agg(F.sum("samples")).collect()[0][0]
    assert total == spark.read.parquet(os.path.join(sf001, "down_sg_util_facts.parquet")).count()
