"""Whether changes of a service group's fiber nodes lowered its load."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cablescope.functions.expressions import exact_mean
from cablescope.schemas import SERVICE_GROUP


def node_split_effect(samples: DataFrame, config: DataFrame, phy: DataFrame, days: int = 7) -> DataFrame:
    """Each change of a group's nodes with its mean daily peak in the ``days`` days before and after.

    ``usual_change`` is the mean change of the groups that kept their nodes at
    the same snapshot, and ``effect`` is what remains without it. The day of
    the snapshot itself counts on neither side. Snapshots in which none of a
    group's channels has a node are passed over.
    """
    groups = config.where("cable_mac IS NOT NULL AND sg_id IS NOT NULL").select(*SERVICE_GROUP, "channel_name").distinct()
    mapped = phy.where("direction = 'UP' AND fiber_node IS NOT NULL AND last_update_time IS NOT NULL")
    nodes = (mapped.select("cmts_id", "channel_name", "fiber_node", F.col("last_update_time").alias("snapshot"))
             .join(groups, ["cmts_id", "channel_name"])
             .groupBy(*SERVICE_GROUP, "snapshot").agg(F.array_sort(F.collect_set("fiber_node")).alias("nodes_after")))
    order = Window.partitionBy(*SERVICE_GROUP).orderBy("snapshot")
    steps = nodes.withColumn("nodes_before", F.lag("nodes_after").over(order)).where("nodes_before IS NOT NULL")

    peaks = (samples.where("NOT isnan(scqam_utilization)").groupBy(*SERVICE_GROUP, F.to_date("start_time").alias("day"))
             .agg(F.max("scqam_utilization").alias("peak")))
    # One row per day around a snapshot, so that the loads join by equal days.
    around = steps.select(*SERVICE_GROUP, "snapshot", F.explode(F.sequence(F.lit(-days), F.lit(days))).alias("offset")).where("offset <> 0")
    around = around.withColumn("day", F.date_add(F.to_date("snapshot"), F.col("offset"))).join(peaks, [*SERVICE_GROUP, "day"])
    means = around.groupBy(*SERVICE_GROUP, "snapshot").agg(
        exact_mean(F.when(F.col("offset") < 0, F.col("peak"))).alias("util_before"),
        exact_mean(F.when(F.col("offset") > 0, F.col("peak"))).alias("util_after"))
    steps = steps.join(means, [*SERVICE_GROUP, "snapshot"], "left").withColumn("change", F.col("util_after") - F.col("util_before"))
    usual = steps.where("nodes_before = nodes_after").groupBy("snapshot").agg(exact_mean("change").alias("usual_change"))
    return steps.where("nodes_before <> nodes_after").join(usual, "snapshot", "left").select(
        *SERVICE_GROUP, "snapshot", "nodes_before", "nodes_after", "util_before", "util_after", "usual_change",
        (F.col("change") - F.col("usual_change")).alias("effect"))
