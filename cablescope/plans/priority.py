"""One work list from the health ranking and the capacity figures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cablescope.functions.ranking import ranked
from cablescope.operators.utilization import upstream_utilization
from cablescope.plans.capacity import parse_time
from cablescope.plans.health import node_health_report
from cablescope.schemas import SERVICE_GROUP
from cablescope.sources.tables import Tables


def plant_priority_report(tables: Tables, as_of) -> DataFrame:
    """Fiber nodes ranked by poor health and by upstream load together.

    A node's load is that of the service groups with a channel that feeds it.
    The two ranks are added; nodes without load figures come last in the second.
    """
    end = parse_time(as_of)
    health = node_health_report(tables, (end - dt.timedelta(days=1)).date()).select(
        "fiber_node", "cmts_id", "health_score", "attention_priority")
    load = upstream_utilization(tables.between("up_sg_util_facts", end - dt.timedelta(days=7), end), as_of)
    load = load.groupBy(*SERVICE_GROUP).agg(F.max("us_max_util").alias("max_util"), F.max("us_above_thresh").alias("hours_above"))
    feeds = (tables("up_channel_config").join(tables("channel_to_cmts_fiber_node"), ["cmts_id", "channel_name"])
             .select(*SERVICE_GROUP, "fiber_node").distinct())
    nodes = load.join(feeds, [*SERVICE_GROUP]).groupBy("fiber_node", "cmts_id").agg(
        F.max("max_util").alias("max_util"), F.max("hours_above").alias("hours_above"))
    both = health.join(nodes, ["fiber_node", "cmts_id"], "left")
    both = ranked(both, [F.desc_nulls_last("hours_above"), F.desc_nulls_last("max_util"), "fiber_node", "cmts_id"], "load_priority")
    return ranked(both.withColumn("sum", F.col("attention_priority") + F.col("load_priority")),
                  ["sum", "attention_priority"], "priority").drop("sum")
