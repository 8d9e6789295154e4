"""Reports without reference SQL, checked against brute force or held-out accuracy."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
import pytest
from pyspark.sql import functions as F

from cablescope import jobs
from cablescope.operators import health as H
from cablescope.operators.profiles import hour_of_week_shapes, sg_load_clusters
from cablescope.operators.risk import fit_risk_model, modem_days, risk_features, score
from cablescope.sources.tables import Tables
from tests.compare import duck


def _key(r, n):
    return tuple(r[i] for i in range(n))


def test_fiber_node_segments_match_union_find(spark, sf001):
    got = {r.fiber_node: (r.segment_id, r.segment_size, r.channels)
           for r in jobs.fiber_node_segments(spark, sf001).collect()}
    edges = duck(sf001).execute(
        "SELECT DISTINCT cmts_id, channel_name, fiber_node FROM channel_to_cmts_fiber_node "
        "WHERE cmts_id IS NOT NULL AND channel_name IS NOT NULL AND fiber_node IS NOT NULL").fetchall()
    parent: dict[str, str] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_channel: dict[tuple, list[str]] = {}
    for c, ch, n in edges:
        by_channel.setdefault((c, ch), []).append(n)
        find(n)
    for nodes in by_channel.values():
        for n in nodes[1:]:
            a, b = find(nodes[0]), find(n)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members: dict[str, list[str]] = {}
    for n in parent:
        members.setdefault(find(n), []).append(n)
    channels: dict[str, set] = {}
    for c, ch, n in edges:
        channels.setdefault(n, set()).add((c, ch))
    expected = {}
    for group in members.values():
        seg = min(group, key=lambda s: s.encode())
        for n in group:
            expected[n] = (seg, len(group), len(channels[n]))
    assert got == expected


def _rank_ok(values, q, got, slack):
    values = sorted(values)
    n = len(values)
    target = max(1, math.ceil(q * n))
    lo = values[max(0, math.floor(target - slack * n) - 1)]
    hi = values[min(n - 1, math.ceil(target + slack * n) - 1)]
    return lo <= got <= hi


def test_approx_utilization_quantiles_rank_error(spark, sf001):
    got = jobs.approx_utilization_quantiles(spark, sf001).collect()
    con = duck(sf001)
    samples = con.execute("""
        SELECT hub_id, cmts_id, cable_mac, sg_id, scqam_utilization FROM up_sg_util_facts
        WHERE start_time BETWEEN TIMESTAMP '2026-01-19 06:00:00' AND TIMESTAMP '2026-01-26 06:00:00'
          AND scqam_utilization IS NOT NULL AND NOT isnan(scqam_utilization)""").fetchall()
    groups: dict[tuple, list[float]] = {}
    for *k, v in samples:
        groups.setdefault(tuple(k), []).append(v)
    assert len(got) == len(groups)
    for r in got:
        vals = groups[_key(r, 4)]
        assert r.samples == len(vals)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert _rank_ok(vals, q, v, 0.01)


def test_approx_modems_within_bound(spark, sf001):
    exact = {_key(r, 3): r.us_cm_count for r in jobs.modem_counts(spark, sf001).collect()}
    est = {_key(r, 3): r.est_modems for r in jobs.approx_modems_per_sg(spark, sf001).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= (1 if n < 20 else 0.05 * n)


def test_approx_node_snr_quantiles(spark, sf001):
    t = Tables(spark, sf001)
    facts = H.day_facts(t.cm_scq_up_day_facts, "2026-01-25")
    pairs = (facts.select("cmts_id", "channel_name", "snr_min")
             .join(t.channel_to_cmts_fiber_node, ["cmts_id", "channel_name"])
             .where(F.col("fiber_node").isNotNull() & F.col("snr_min").isNotNull()).collect())
    groups: dict[tuple, list[float]] = {}
    for r in pairs:
        groups.setdefault((r.fiber_node, r.cmts_id), []).append(r.snr_min)
    got = jobs.approx_node_snr_quantiles(spark, sf001).collect()
    assert {(r.fiber_node, r.cmts_id) for r in got} == set(groups)
    for r in got:
        vals = groups[(r.fiber_node, r.cmts_id)]
        assert r.readings == len(vals) and r.min_snr == min(vals)
        assert _rank_ok(vals, 0.1, r.p10, 0.01) and _rank_ok(vals, 0.5, r.p50, 0.01)


def test_sample_is_reproducible_whole_and_near_fraction(spark, sf001):
    a = jobs.sampled_modem_days(spark, sf001, fraction=0.1, seed=3)
    b = jobs.sampled_modem_days(spark, sf001, fraction=0.1, seed=3).repartition(7)
    rows_a = sorted(map(str, a.collect()))
    assert rows_a == sorted(map(str, b.collect()))
    kept = {(r.cm_mac, r.ptime) for r in a.select("cm_mac", "ptime").collect()}
    all_rows = Tables(spark, sf001).cm_scq_up_day_facts
    whole = all_rows.join(spark.createDataFrame(list(kept), "cm_mac string, ptime date"),
                          ["cm_mac", "ptime"], "left_semi")
    assert whole.count() == a.count()
    total = all_rows.where(F.col("cm_mac").isNotNull()).select("cm_mac", "ptime").distinct().count()
    sd = math.sqrt(total * 0.1 * 0.9)
    assert abs(len(kept) - 0.1 * total) <= 4 * sd


def test_load_clusters_assign_nearest_centre(spark, sf001):
    out = jobs.sg_load_clusters(spark, sf001, k=3, seed=5)
    shapes = {_key(r, 4): np.array(r.shape)
              for r in hour_of_week_shapes(Tables(spark, sf001).up_sg_util_facts).collect()}
    rows = out.collect()
    assert len(rows) == len(shapes)
    centres = {}
    for r in rows:
        centres.setdefault(r.cluster, []).append(shapes[_key(r, 4)])
    means = {c: np.mean(v, axis=0) for c, v in centres.items()}
    for r in rows:
        x = shapes[_key(r, 4)]
        d = {c: float(np.linalg.norm(x - m)) for c, m in means.items()}
        assert d[r.cluster] <= min(d.values()) + 1e-6
        assert r.distance == pytest.approx(d[r.cluster], rel=1e-6, abs=1e-6)


def test_risk_model_beats_chance_on_held_out_days(spark, sf001):
    t = Tables(spark, sf001)
    feats = risk_features(modem_days(t.cm_scq_up_day_facts, t.cm_status_day_facts,
                                     "2026-01-05", "2026-02-01")).checkpoint()
    train = feats.where(F.col("ptime") < "2026-01-24")
    held = feats.where((F.col("ptime") >= "2026-01-24") & F.col("label").isNotNull())
    scaler, model = fit_risk_model(train)
    scored = score(held, scaler, model).select("risk", "label").toPandas()
    pos = scored[scored.label == 1.0].risk.to_numpy()
    neg = scored[scored.label == 0.0].risk.to_numpy()
    assert len(pos) > 0 and len(neg) > 0
    auc = (pos[:, None] > neg[None, :]).mean() + 0.5 * (pos[:, None] == neg[None, :]).mean()
    assert auc > 0.6, auc
    out = jobs.modem_degradation_risk(spark, sf001)
    assert out.where((F.col("risk") < 0) | (F.col("risk") > 1)).count() == 0
    assert out.count() == out.select("cm_mac").distinct().count()



def test_peak_forecast_matches_weighted_mean_by_hand(spark, sf001):
    import datetime as dt

    got = {(_key(r, 4), r.weekday, r.hour): r for r in jobs.sg_peak_forecast(spark, sf001).collect()}
    peaks = duck(sf001).execute("""
        SELECT hub_id, cmts_id, cable_mac, sg_id, date_trunc('hour', start_time) AS h,
               max(CASE WHEN isnan(scqam_utilization) THEN NULL ELSE scqam_utilization END) AS p
        FROM up_sg_util_facts GROUP BY ALL""").fetchall()
    peaks = [r for r in peaks if r[4] is not None and r[5] is not None]

    def monday(h):
        d = h.date()
        return d - dt.timedelta(days=d.weekday())

    last = max(monday(r[4]) for r in peaks)
    groups: dict = {}
    for hub, cmts, mac, sg, h, p in peaks:
        age = (last - monday(h)).days // 7
        groups.setdefault(((hub, cmts, mac, sg), h.weekday() + 1, h.hour), []).append((0.5 ** age, p))
    assert set(got) == set(groups)
    for key, items in groups.items():
        r = got[key]
        f = sum(w * p for w, p in items) / sum(w for w, _ in items)
        assert r.forecast_peak == pytest.approx(f)
        assert r.low == min(p for _, p in items) and r.high == max(p for _, p in items)
        assert r.weeks_used == len(items)


def test_segments_settle_on_a_long_chain(spark):
    from cablescope.operators.topology import fiber_node_segments
    from cablescope.schemas import TABLES

    # a chain n000 - n001 - ... - n999 where each channel feeds two neighbouring nodes, plus a lone node
    rows = [("C1", f"ch{i}", f"n{i:03d}") for i in range(1000)]
    rows += [("C1", f"ch{i}", f"n{i + 1:03d}") for i in range(999)]
    rows += [("C2", "chx", "z1"), ("C2", "chx", None)]
    node_map = spark.createDataFrame(rows, TABLES["channel_to_cmts_fiber_node"].schema)
    got = {r.fiber_node: (r.segment_id, r.segment_size) for r in fiber_node_segments(node_map).collect()}
    assert got == {**{f"n{i:03d}": ("n000", 1000) for i in range(1000)}, "z1": ("z1", 1)}


@settings(max_examples=5, deadline=None)
@given(minutes=st.lists(st.integers(0, 6 * 24 * 60), min_size=1, max_size=60), gap=st.integers(1, 600))
def test_sample_gaps_match_a_single_sort(spark, minutes, gap):
    import datetime as dt

    from cablescope.operators.utilization import sample_gaps
    from cablescope.schemas import TABLES

    start = dt.datetime(2026, 1, 5)
    times = [start + dt.timedelta(minutes=m) for m in minutes]
    rows = [("h1", "C1", "mac1", 1, t, 10.0) for t in times] + [("h1", "C1", "mac1", 1, times[0], 20.0)]
    rows += [(None, "C1", "mac1", 1, t, 1.0) for t in times[::3]]
    df = spark.createDataFrame(rows, TABLES["up_sg_util_facts"].schema).repartition(3)
    got = sorted((r.hub_id or "", r.gap_start, r.gap_end, r.gap_minutes) for r in sample_gaps(df, gap).collect())
    expected = []
    for hub, ts in (("h1", times), ("", times[::3])):
        ordered = sorted(set(ts))
        for a, b in zip(ordered, ordered[1:]):
            if (b - a) > dt.timedelta(minutes=gap):
                expected.append((hub, a, b, int((b - a).total_seconds() // 60)))
    assert got == sorted(expected)


def test_missing_signal_counts_as_the_usual_signal(spark):
    made = lambda name, snr, critical: [
        (name, dt.date(2026, 1, d), 0.0, 0.0, snr, 40.0, 4, critical and d % 2 == 1, False, False, 0) for d in range(1, 9)]
    rows = [r for m in range(40) for r in made(f"m{m}", 10.0 if m % 4 == 1 else 38.0, m % 4 == 1)]
    schema = ("cm_mac string, ptime date, cer double, ccer double, snr double, tx double, channels long, "
              "critical boolean, offline boolean, warning boolean, resets long")
    fitted = fit_risk_model(risk_features(spark.createDataFrame(rows, schema)))
    asked = [r for name, snr in (("none", None), ("mean", 31.0), ("low", 10.0)) for r in made(name, snr, False)]
    risk = {r.cm_mac: r.risk for r in score(risk_features(spark.createDataFrame(asked, schema)), *fitted).collect()}
    assert risk["none"] == pytest.approx(risk["mean"]) and risk["low"] > 1.5 * risk["none"]


def test_clusters_settle_from_any_start(spark, sf001):
    columns = ["hub_id", "cmts_id", "cable_mac", "sg_id", "cluster"]
    samples = Tables(spark, sf001).up_sg_util_facts
    few, many = (sorted(map(str, sg_load_clusters(samples, max_iter=n).select(*columns).collect())) for n in (1, 64))
    assert few == many
