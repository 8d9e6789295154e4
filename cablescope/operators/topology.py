"""Topology audits over the channel-to-node maps.

The node maps grow with the number of CMTSs, not with the readings. Sets are
built per (node, CMTS), which holds a handful of channels, so no group ever
collects an unbounded list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cablescope.functions.components import connected_components
from cablescope.functions.joins import semi_join_null_safe
from cablescope.operators.intervals import runs

MAPPING = ("cmts_id", "channel_name", "fiber_node", "direction")


def node_channel_sets(node_map: DataFrame) -> DataFrame:
    """Sorted distinct channels per (fiber node, CMTS)."""
    rows = node_map.where(F.col("fiber_node").isNotNull() & F.col("cmts_id").isNotNull())
    return rows.groupBy("fiber_node", "cmts_id").agg(
        F.sort_array(F.collect_set("channel_name")).alias("channels"))


def topology_audit(node_map: DataFrame) -> DataFrame:
    """Nodes configured under several CMTSs or with differing channel sets."""
    rows = node_map.select("cmts_id", "channel_name", "fiber_node").distinct().where(
        F.col("fiber_node").isNotNull())
    cmts = rows.groupBy("fiber_node").agg(F.count_distinct("cmts_id").alias("unique_cmts_ids"))
    sets = node_channel_sets(rows).groupBy("fiber_node").agg(
        F.count_distinct("channels").alias("unique_channel_sets"))
    both = cmts.join(sets, "fiber_node", "left").select(
        "fiber_node", "unique_cmts_ids",
        F.coalesce("unique_channel_sets", F.lit(0)).cast("bigint").alias("unique_channel_sets"))
    return both.where((F.col("unique_cmts_ids") > 1) | (F.col("unique_channel_sets") > 1))


def fiber_node_segments(node_map: DataFrame) -> DataFrame:
    """Connected components of nodes linked by a shared upstream channel.

    Every node of a channel is linked to the channel's smallest node. The
    result labels each node with the smallest node name of its segment; the
    rounds needed grow with the logarithm of the longest chain of nodes.
    """
    channel = ["cmts_id", "channel_name"]
    edges = node_map.select(*channel, "fiber_node").dropna().distinct()
    least = edges.groupBy(*channel).agg(F.min("fiber_node").alias("least"))
    links = edges.join(least, channel).select("fiber_node", "least")
    labels = connected_components(links, "fiber_node", "least").select(
        F.col("node").alias("fiber_node"), F.col("component").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("segment_size"))
    channels = edges.groupBy("fiber_node").agg(
        F.count_distinct("cmts_id", "channel_name").alias("channels"))
    return (labels.join(sizes, "label").join(channels, "fiber_node")
            .select("fiber_node", F.col("label").alias("segment_id"), "segment_size", "channels"))


def _snapshot_pairs(phy: DataFrame) -> DataFrame:
    """Each snapshot time with the one before it (one row per snapshot)."""
    snaps = phy.select(F.col("last_update_time").alias("snapshot")).where(
        F.col("snapshot").isNotNull()).distinct()
    return snaps.withColumn("previous", F.lag("snapshot").over(Window.orderBy("snapshot")))


def topology_snapshot_diff(phy: DataFrame) -> DataFrame:
    """Mappings added or removed between consecutive snapshots, per CMTS present in both.

    Both sides are tagged with the later snapshot of their pair and merged in
    one aggregation, which avoids a full outer join.
    """
    pairs = _snapshot_pairs(phy).where(F.col("previous").isNotNull())
    maps = phy.select(*MAPPING, F.col("last_update_time").alias("t")).distinct()
    cur = maps.join(pairs, maps["t"] == pairs["snapshot"]).select(
        "snapshot", "previous", *MAPPING, F.lit(True).alias("now"), F.lit(False).alias("before"))
    old = maps.join(pairs, maps["t"] == pairs["previous"]).select(
        "snapshot", "previous", *MAPPING, F.lit(False).alias("now"), F.lit(True).alias("before"))
    flags = cur.unionByName(old).groupBy("snapshot", "previous", *MAPPING).agg(
        F.bool_or("now").alias("now"), F.bool_or("before").alias("before"))
    presence = flags.groupBy("snapshot", "cmts_id").agg(
        F.bool_or("now").alias("in_now"), F.bool_or("before").alias("in_before"))
    both = presence.where("in_now AND in_before").select("snapshot", "cmts_id")
    changed = semi_join_null_safe(flags.where(F.col("now") != F.col("before")), both,
                                  ["snapshot", "cmts_id"])
    return changed.select(
        "snapshot", "previous", *MAPPING,
        F.when(F.col("now"), F.lit("added")).otherwise(F.lit("removed")).alias("change"))


def validity(mapping_runs: DataFrame) -> DataFrame:
    """Validity intervals from the ``runs`` of mappings over their CMTS's snapshots."""
    return mapping_runs.select(*MAPPING, F.col("first").alias("valid_from"), F.col("next").alias("valid_to"),
                               F.col("next").isNull().alias("is_current"))


def channel_node_history(phy: DataFrame) -> DataFrame:
    """Validity intervals of each mapping over its CMTS's snapshots."""
    return validity(runs(phy, MAPPING[:1], MAPPING[1:], "last_update_time"))


def node_map_reconciliation(phy: DataFrame, node_map: DataFrame, day_readings: DataFrame) -> DataFrame:
    """Channel-to-node mappings that only one of the two node maps has, and the modems on the channel.

    Each CMTS counts with its own latest physical snapshot. ``day_readings``
    are the readings of the day whose modems are counted.
    """
    channel = ["cmts_id", "channel_name"]
    latest = phy.groupBy("cmts_id").agg(F.max("last_update_time").alias("last_update_time"))
    physical = phy.join(latest, ["cmts_id", "last_update_time"]).where("direction = 'UP'")
    both = (physical.select(*channel, "fiber_node", F.lit("physical").alias("map"))
            .unionByName(node_map.select(*channel, "fiber_node", F.lit("cmts").alias("map"))).dropna())
    mappings = both.groupBy(*channel, "fiber_node").agg(F.collect_set("map").alias("maps"))
    nodes = both.groupBy(*channel).agg(*[
        F.array_sort(F.collect_set(F.when(F.col("map") == other, F.col("fiber_node")))).alias(f"not_{own}")
        for own, other in (("physical", "cmts"), ("cmts", "physical"))])
    modems = day_readings.groupBy(*channel).agg(F.count_distinct("cm_mac").alias("modems"))
    found = mappings.where(F.size("maps") == 1).withColumn("found_in", F.col("maps")[0])
    return (found.join(nodes, channel).join(modems, channel, "left").select(
        *channel, "fiber_node", "found_in",
        F.when(F.col("found_in") == "physical", F.col("not_physical")).otherwise(F.col("not_cmts")).alias("other_nodes"),
        F.coalesce("modems", F.lit(0)).cast("bigint").alias("modems")))
