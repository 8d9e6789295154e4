"""Document sink behaviour and the shape of the physical plans."""

from __future__ import annotations

import glob
import io
import json
import os
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from cablescope import jobs
from cablescope.plans import health as PH
from cablescope.schemas import TABLES
from cablescope.sinks.documents import write_documents
from cablescope.sources import tables
from cablescope.sources.tables import Tables


def _lines(folder: str) -> list[str]:
    out = []
    for path in glob.glob(os.path.join(folder, "**", "part-*"), recursive=True):
        with open(path) as fh:
            out.extend(line for line in fh.read().splitlines() if line)
    return out


def test_documents_rerun_replaces_and_keeps_nulls(spark, sf001, workdir):
    docs = PH.health_documents(PH.node_health_range(Tables(spark, sf001), "2026-01-25"))
    n = docs.count()
    target = os.path.join(workdir, "docs")
    write_documents(docs, target=target, partition_col="day")
    write_documents(docs, target=target, partition_col="day")
    lines = _lines(target)
    assert len(lines) == n
    ids = [json.loads(x)["_id"] for x in lines]
    assert len(set(ids)) == n
    body = json.loads(lines[0])["document"]
    assert set(body) >= {"FIBER_NODE", "CMTS_ID", "Health_Score", "Attention_Priority", "PTIME"}
    with_null = docs.limit(1).withColumn("CMTS_ID", F.lit(None).cast("string"))
    write_documents(with_null, target=os.path.join(workdir, "nulls"))
    assert json.loads(_lines(os.path.join(workdir, "nulls"))[0])["document"]["CMTS_ID"] is None


class FolderSender:
    """Writes each batch to its own file, so batches sent from executors can be counted."""

    def __init__(self, folder: str, fail: bool = False):
        self.folder = folder
        self.fail = fail

    def __call__(self, batch):
        if self.fail:
            raise RuntimeError("bulk request rejected")
        import uuid

        with open(os.path.join(self.folder, uuid.uuid4().hex), "w") as fh:
            fh.write("\n".join(doc for _, doc in batch))


def test_sender_batches_fail_loudly_and_skip_empty_input(spark, sf001, workdir):
    docs = PH.health_documents(PH.node_health_range(Tables(spark, sf001), "2026-01-25"))
    n = docs.count()
    ok = os.path.join(workdir, "sent")
    os.makedirs(ok)
    write_documents(docs, sender=FolderSender(ok), batch_size=7)
    sent = []
    for path in glob.glob(os.path.join(ok, "*")):
        with open(path) as fh:
            batch = fh.read().splitlines()
        assert 0 < len(batch) <= 7
        sent.extend(batch)
    assert len(sent) == n
    with pytest.raises(Exception):
        write_documents(docs, sender=FolderSender(ok, fail=True))
    empty = os.path.join(workdir, "empty")
    os.makedirs(empty)
    write_documents(docs.where(F.lit(False)), sender=FolderSender(empty, fail=True))
    assert os.listdir(empty) == []


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", [
    "capacity_report", "node_health_report", "health_run_metrics", "modem_counts",
    "upstream_utilization", "sample_gaps", "daily_modem_churn", "topology_snapshot_diff",
    "channel_node_history", "modems_in_two_groups", "capability_mix_per_node",
])
def test_plans_stay_in_the_jvm_without_cartesian_products(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name}: {bad}"


def test_day_and_window_filters_reach_the_scan(spark, sf001):
    plan = _plan(jobs.node_category_counts(spark, sf001))  # what the node ranking stores before it ranks
    assert "EqualTo(ptime,2026-01-25)" in plan
    plan = _plan(jobs.upstream_utilization(spark, sf001))
    assert "GreaterThanOrEqual(start_time,2026-01-19T06:00)" in plan
    plan = _plan(jobs.modem_profile_mix(spark, sf001))
    assert "EqualTo(ptime,ScalarSubquery" in plan


def test_modem_summary_needs_no_window_over_raw_readings(spark, sf001):
    from cablescope.operators import health as H

    facts = H.day_facts(Tables(spark, sf001).cm_scq_up_day_facts, "2026-01-25")
    plan = _plan(H.modem_day_summary(H.channel_health_status(facts)))
    assert not re.findall(r"^\(\d+\) Window", plan, flags=re.M)
    assert re.findall(r"partial_count", plan)


def test_reports_take_the_tables_of_a_relational_store(spark, sf0001, monkeypatch):
    asked = {}

    def read(spark, url, name, properties, column, first, last, partitions, nan_as_null):
        asked[name] = (url, properties, column, first, last, partitions)
        return tables.read_table(spark, sf0001, name, nan_as_null)

    monkeypatch.setattr(tables, "read_jdbc", read)
    store = tables.JdbcTables(spark, "jdbc:made-up", {"user": "reader"}, ("2026-01-01", "2026-02-01"), 4)
    assert sorted(map(str, jobs.capacity_report(spark, store).collect())) == sorted(map(str, jobs.capacity_report(spark, sf0001).collect()))
    assert asked["up_sg_util_facts"] == ("jdbc:made-up", {"user": "reader"}, "start_time", "2026-01-01", "2026-02-01", 4)
    for name, (_, _, column, first, last, _) in asked.items():
        assert column == TABLES[name].time_column and (first is None) == (last is None) == (column is None)
