"""Hand-worked cases of load series, maintenance windows, modem records and delivery. All rows are made up."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from cablescope.operators import modems, splits
from cablescope.schemas import TABLES
from cablescope.sinks.delivery import Busy, deliver

MONDAY = dt.datetime(2026, 1, 5)


def frame(spark, name, rows):
    return spark.createDataFrame(rows, TABLES[name].schema)


def load(hours, value, sg=1, hub="h", cmts="C"):
    return (hub, cmts, "m", sg, MONDAY + dt.timedelta(hours=hours), value)


def test_split_against_groups_left_alone(spark):
    first, second, third = (MONDAY + dt.timedelta(days=k) for k in (0, 10, 20))
    config = [("C", "m", k, f"c{k}") for k in (1, 2, 3)] + [("C", "m", 1, "c1b")]
    phy = [("C", f"c{k}", f"N{k}", "UP", t) for k in (1, 2, 3) for t in (first, second, third)]
    phy += [("C", "c1b", "É", "UP", second), ("C", "c2", "other", "DOWN", second), ("C", "c3", None, "UP", second), ("C", "c1", "X", "UP", None)]
    loads = {1: (80.0, 30.0), 2: (50.0, 60.0), 3: (50.0, 40.0 + 30.0)}
    rows = [load(24 * (10 + side * k), u, sg=sg) for sg, pair in loads.items() for side, u in zip((-1, 1), pair) for k in (1, 7)]
    rows += [load(240, 99.0), load(24 * 2, 99.0), load(24 * 18, 99.0)]  # the day itself, and eight days off
    got = splits.node_split_effect(frame(spark, "up_sg_util_facts", rows), frame(spark, "up_channel_config", config),
                                   frame(spark, "channel_to_phy_fiber_node", phy)).orderBy("snapshot").collect()
    assert [(r.sg_id, r.snapshot, r.nodes_before, r.nodes_after) for r in got] == [
        (1, second, ["N1"], ["N1", "É"]), (1, third, ["N1", "É"], ["N1"])]
    assert tuple(got[0])[6:] == (80.0, 30.0, 15.0, -65.0)


def test_modem_records_take_the_latest_known_figures(spark):
    d = [MONDAY.date() + dt.timedelta(days=k) for k in range(4)]
    readings = [(d[2], "p", c, "m", mac, "a", 0.0, 0.0, 30.0, 40.0, "") for c, mac in (("C2", "AA"), ("C1", "aa"), (None, "aa"), ("C1", None))]
    profiles = [("C1", "m", "aa", d[0], 7, 3), ("C1", "m", "aa", d[1], 5, None), ("C1", "m", "Aa", d[1], 6, None), ("C9", "m", "aa", None, 99, 99)]
    status = [(d[0], "aa", "C3", 4, 1), (d[1], "aa", "C3", 0, None), (None, "only", "C3", 1, 1)]
    attributes = [("AA", "DOCSIS31"), ("aa", "docsis31"), ("aa", "unknown"), ("bb", "docsis30"), ("bb", "docsis20"), (None, "docsis30")]
    got = modems.modem_master_records(*(frame(spark, n, r) for n, r in (
        ("cm_scq_up_day_facts", readings), ("cm_data_day_facts", profiles), ("cm_status_day_facts", status), ("cm_attributes", attributes))))
    nothing = (None, None, [], None, None, None, None, None, None)
    assert {r.cm_mac: tuple(r)[1:] for r in got.collect()} == {
        "aa": (d[0], d[2], ["C1", "C2"], 6, 3, 0, 1, d[0], "docsis31"), "bb": nothing, "only": nothing}


def service(folder, busy=1):
    """Keeps requests as files; each is busy at first, and documents that hold a 7 are refused."""

    def take(request):
        name = f"{folder}/{request[0][0]}"
        tries = len([x for x in os.listdir(folder) if x.startswith(f"{request[0][0]}.")])
        open(f"{name}.{tries}", "w").close()
        if tries < busy:
            raise Busy
        with open(f"{name}-taken", "w") as f:
            json.dump(request, f)
        return {id_: "holds a 7" for id_, document in request if "7" in document}

    return take


def test_every_document_is_accounted_for(spark, workdir):
    docs = spark.range(0, 30, 1, 3).selectExpr("concat('d', id) AS _id", "concat('{\"n\":', id, '}') AS document", "id AS n")
    got = deliver(docs, service(workdir), batch_size=4, pause=0.01)
    for _ in range(2):  # reading the outcome again sends nothing
        assert {r.n: r.reason for r in got.collect()} == {k: "holds a 7" if k in (7, 17, 27) else None for k in range(30)}
    taken = [json.load(open(f"{workdir}/{x}")) for x in os.listdir(workdir) if x.endswith("-taken")]
    assert sorted(map(len, taken)) == [2, 2, 2] + [4] * 6 and len({id_ for t in taken for id_, _ in t}) == 30


def test_no_documents_no_request_and_a_busy_service_fails(spark, workdir):
    docs = spark.range(3).selectExpr("concat('d', id) AS _id", "'{}' AS document")
    assert deliver(docs.limit(0), service(workdir)).count() == 0 and not os.listdir(workdir)
    with pytest.raises(Exception, match="stayed busy for 2 attempts"):
        deliver(docs, service(workdir, busy=99), attempts=2, pause=0.01)
