"""How often, and how wide, the readings of a report are moved between tasks. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from cablescope.operators import faults, health, risk
from cablescope.schemas import TABLES

DAY = dt.date(2026, 1, 25)


def steps(df, name: str, column: str) -> list[str]:
    """The steps of the plan of one kind that have ``column`` among their keys."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if f"{name}(" in line and f"{column}#" in line]


@pytest.fixture(scope="module")
def tables(spark):
    def reading(mac, k, channel="us1"):
        return (DAY, "hub", "C1", "mac", mac, channel, 0.0, 0.0, 35.0, 40.0 + k, "none(0)")

    rows = [reading("repeated", 0)] * 9 + [reading("clone", k) for k in range(9)] + [reading(None, 0)]
    rows += [reading("kept", 0), reading("kept", 1), reading("kept", 2, "us2"), reading("kept", 3, None)]
    status = [(DAY, m, "C1", 5, 1) for m in ("repeated", "clone", "kept")] + [(DAY, "kept", "C2", 0, 2)]
    return (spark.createDataFrame(rows, TABLES["cm_scq_up_day_facts"].schema),
            spark.createDataFrame(status, "ptime date, cm_mac string, cmts_id string, online_count int, reset_counts int"))


def test_classification_moves_readings_once(tables):
    got = health.classified_modems(*tables, DAY)
    assert len(steps(got, "Exchange hashpartitioning", "cm_mac")) == 2  # the readings and the status rows
    assert not steps(got, "HashAggregate", "snr_min")
    assert sorted((r.cm_mac, r.category) for r in got.collect()) == [("kept", "Good"), ("kept", "Offline"), ("repeated", "Good")]


def test_risk_history_moves_readings_once(tables):
    got = risk.modem_days(*tables, DAY, DAY)
    assert len(steps(got, "Exchange hashpartitioning", "cm_mac")) == 2  # the readings and the status rows
    assert sorted((r.cm_mac, r.channels, r.tx, r.offline, r.resets) for r in got.collect()) == [
        ("kept", 2, 43.0, True, 3), ("repeated", 1, 40.0, False, 1)]


def test_churn_moves_readings_once(tables):
    got = health.daily_modem_churn(tables[0])
    assert len(steps(got, "Exchange hashpartitioning", "cm_mac")) == 1
    assert sorted(map(tuple, got.collect())) == [("C1", DAY + dt.timedelta(days=1), 0, 0, 3)]


def test_scans_keep_no_readings_for_the_correlation(spark, tables):
    samples = spark.createDataFrame([], TABLES["up_sg_util_facts"].schema)
    config = spark.createDataFrame([], TABLES["up_channel_config"].schema)
    assert not steps(faults.load_error_correlation(samples, tables[0], config), "HashAggregate", "snr_min")
