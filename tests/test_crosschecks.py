"""Hand-worked cases of the reports that compare tables. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cablescope.functions.ranking import ranked
from cablescope.operators import faults, topology
from cablescope.schemas import TABLES

DAY = dt.date(2026, 1, 25)


def frame(spark, name, rows):
    return spark.createDataFrame(rows, TABLES[name].schema)


def reading(mac, channel, cer, day=DAY, cmts="C1", tx=40.0):
    return (day, "hub", cmts, "mac", mac, channel, cer, 0.0, 35.0, tx, "none(0)")


def test_plant_faults_and_home_faults(spark):
    rows = [reading(f"m{k}", "shared", 2.0 if k < 2 else 0.0) for k in range(6)]  # 2 of 6 modems: faulty
    rows += [reading(f"q{k}", "quiet", 0.0) for k in range(9)] + [reading("h", "quiet", 3.0)]  # 1 of 10: not faulty
    rows += [reading("m0", "quiet2", 2.0), reading("m0", "quiet2", 0.0, tx=41.0), reading("s", "small", 9.0)]  # 1 of 1: too few modems
    rows += [reading("clone", "quiet", 5.0, tx=float(k)) for k in range(9)]
    rows += [reading(None, "shared", 5.0), reading("n", None, 5.0), reading("old", "shared", 5.0, day=DAY - dt.timedelta(days=1))]
    nodes = [("C1", "shared", "B"), ("C1", "shared", "A"), ("C1", "shared", "A"), ("C1", "quiet2", "É"), ("C1", "quiet", None), ("C2", "small", "X")]
    got = faults.fault_localization(frame(spark, "cm_scq_up_day_facts", rows), frame(spark, "channel_to_cmts_fiber_node", nodes), DAY)
    assert {tuple(r) for r in got.withColumn("nodes", F.array_join("nodes", " ")).collect()} == {
        ("m0", 2, 1, 1.0, "plant", "A B É"), ("m1", 1, 1, 2 / 6, "plant", "A B"), ("h", 1, 0, 0.1, "home", ""), ("s", 1, 0, 1.0, "home", "")}


def test_errors_against_load(spark):
    days = [DAY + dt.timedelta(days=k) for k in range(4)]
    samples = [("hub", "C1", "mac", g, dt.datetime.combine(d, dt.time(k)), u - k) for g in (1, 2, 3) for d, u in zip(days, (20.0, 40.0, 60.0, 80.0)) for k in (0, 5)]
    # Of 4 modems 0, 1, 2 and 3 are impaired on channel a, always 1 on channel b; group 3 has two days only.
    readings = [reading(f"m{k}", c, 0.5 if k < bad else 0.0, day=d) for n, d in enumerate(days) for k in range(4) for c, bad in (("a", n), ("b", 1))]
    readings += [reading("m", "c", 0.5, day=d) for d in days[:2]] + readings[:3]
    config = [("C1", "mac", 1, "a"), ("C1", "mac", 1, "a"), ("C1", "mac", 2, "b"), ("C1", "mac", 3, "c"), ("C1", None, 1, "a")]
    got = faults.load_error_correlation(frame(spark, "up_sg_util_facts", samples), frame(spark, "cm_scq_up_day_facts", readings),
                                        frame(spark, "up_channel_config", config)).orderBy("sg_id").collect()
    assert [(r.sg_id, r.days, r.avg_util, r.avg_impaired) for r in got] == [(1, 4, 50.0, 0.375), (2, 4, 50.0, 0.25)]
    assert got[0].correlation == pytest.approx(1.0) and got[1].correlation is None


def test_node_maps_that_disagree(spark):
    old, new = dt.datetime(2026, 1, 5), dt.datetime(2026, 1, 19)
    phy = [("C1", "a", "N1", "UP", old), ("C1", "a", "N2", "UP", new), ("C1", "b", "N3", "UP", new), ("C1", "b", "N3", "UP", new),
           ("C1", "d", "N9", "DOWN", new), ("C2", "a", "N5", "UP", old), ("C3", "a", "N6", "UP", old), ("C3", "a", "N6", "DOWN", new)]
    cmts = [("C1", "a", "N1"), ("C1", "b", "N3"), ("C1", "a", "N0"), ("C3", "a", None)]
    readings = [reading("m1", "a", 0.0), reading("m1", "a", 1.0), reading("m2", "a", 0.0), reading(None, "a", 0.0)]
    got = topology.node_map_reconciliation(frame(spark, "channel_to_phy_fiber_node", phy), frame(spark, "channel_to_cmts_fiber_node", cmts),
                                           frame(spark, "cm_scq_up_day_facts", readings))
    assert {(*r[:4], tuple(r.other_nodes), r.modems) for r in got.collect()} == {
        ("C1", "a", "N2", "physical", ("N0", "N1"), 2), ("C1", "a", "N1", "cmts", ("N2",), 2), ("C1", "a", "N0", "cmts", ("N2",), 2),
        ("C2", "a", "N5", "physical", (), 0)}


def test_ranks_equal_those_of_one_sort(spark):
    df = spark.range(3000).selectExpr("id", "nullif(pmod(xxhash64(id), 50), 7) AS a", "id % 3 AS day", "id AS number").repartition(7)
    got = ranked(df, [F.desc_nulls_last("a"), "id"], "rank", by=["day"])
    want = df.selectExpr("*", "CAST(row_number() OVER (PARTITION BY day ORDER BY a DESC NULLS LAST, id) AS int) AS rank")
    assert got.exceptAll(want).isEmpty() and got.count() == 3000
    assert ranked(df.limit(0), ["id"], "rank").count() == 0
