"""Modem, channel and topology inventory per MAC domain and service group.

Fact tables (modem readings, provisioning) are reduced to one row per modem
and group before they meet the modem-sized attributes table, so the only
large shuffle is keyed by modem MAC, which has no hot values. Configuration
and topology tables grow with the number of CMTSs, not with the facts; the
adaptive planner broadcasts them when their measured size allows and falls
back to a shuffle join otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cablescope.functions.ranking import ranked
from cablescope.operators.filters import latest_snapshot
from cablescope.schemas import MAC_DOMAIN, SERVICE_GROUP, UPSTREAM_GROUP

CAPABILITIES = ("docsis20", "docsis30", "docsis31")


def modem_profile_mix(day_facts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean provisioned ceilings and modem count per MAC domain.

    ``day_facts`` holds the provisioning rows of the chosen day (see
    :func:`latest_day`). Repeated and second-profile rows collapse in the
    per-modem maximum.
    """
    per_modem = day_facts.groupBy(*by, *MAC_DOMAIN, "cm_mac").agg(
        F.max("profile_max_bw_down").alias("down"), F.max("profile_max_bw_up").alias("up"))
    return per_modem.groupBy(*by, *MAC_DOMAIN).agg(
        F.avg("down").alias("ds_avg_profile"),
        F.avg("up").alias("us_avg_profile"),
        F.count(F.lit(1)).alias("cm_count"),
    )


def latest_day(facts: DataFrame) -> DataFrame:
    """Rows on the table-wide latest ``ptime``."""
    return latest_snapshot(facts, "ptime")


def profile_tier_distribution(day_facts: DataFrame) -> DataFrame:
    """Modems per MAC domain and downstream tier (the modem's largest ceiling)."""
    per_modem = day_facts.groupBy(*MAC_DOMAIN, "cm_mac").agg(
        F.max("profile_max_bw_down").alias("tier_bps"))
    return (per_modem.where(F.col("cm_mac").isNotNull() & F.col("tier_bps").isNotNull())
            .groupBy(*MAC_DOMAIN, "tier_bps").agg(F.count(F.lit(1)).alias("modems")))


def downstream_channel_count(config: DataFrame, width: int = 6_000_000) -> DataFrame:
    """Configured downstream channels of one width per MAC domain (not distinct)."""
    return (config.where(F.col("width") == F.lit(width))
            .groupBy(*MAC_DOMAIN).agg(F.count("channel_name").alias("channel_count")))


def downstream_width_capacity(config: DataFrame, narrow_max_hz: int = 8_000_000) -> DataFrame:
    """Configured spectrum split into single-carrier and wide (OFDM) channels."""
    rows = (config.where(F.col("channel_name").isNotNull() & F.col("width").isNotNull())
            .select(*MAC_DOMAIN, "channel_name", "width").distinct())
    narrow = F.col("width") <= F.lit(narrow_max_hz)
    agg = rows.groupBy(*MAC_DOMAIN).agg(
        F.count_if(narrow).alias("narrow_channels"),
        F.sum(F.when(narrow, F.col("width")).otherwise(F.lit(0))).cast("bigint").alias("narrow_hz"),
        F.count_if(~narrow).alias("wide_channels"),
        F.sum(F.when(~narrow, F.col("width")).otherwise(F.lit(0))).cast("bigint").alias("wide_hz"),
    )
    return agg.withColumn("total_hz", F.col("narrow_hz") + F.col("wide_hz"))


def upstream_channel_count(config: DataFrame) -> DataFrame:
    """Distinct configured channel names per service group."""
    return (config.where(F.col("cmts_id").isNotNull() & F.col("cable_mac").isNotNull()
                         & F.col("sg_id").isNotNull())
            .groupBy(*SERVICE_GROUP).agg(F.count_distinct("channel_name").alias("uchc")))


def service_group_size(config: DataFrame) -> DataFrame:
    """Distinct service groups configured per MAC domain."""
    return config.groupBy(*MAC_DOMAIN).agg(F.count_distinct("sg_id").alias("sg_size"))


def service_group_topology(config: DataFrame, phy: DataFrame) -> DataFrame:
    """Reference channel, joined channel count and smallest fiber node per group.

    Every physical snapshot takes part, so repeated rows and snapshots
    multiply the count, as in the weekly report. The versioned node map is
    first reduced to one row per (CMTS, channel) holding its match count and
    smallest node, so the join does not fan out by snapshots times nodes:
    the count of pairs is the sum of the per-channel counts.
    """
    per_channel = (phy.where(F.col("direction") == F.lit("UP"))
                   .where(F.col("cmts_id").isNotNull() & F.col("channel_name").isNotNull())
                   .groupBy("cmts_id", "channel_name")
                   .agg(F.count(F.lit(1)).alias("pairs"), F.min("fiber_node").alias("fiber_node")))
    c = config.select(*SERVICE_GROUP, "channel_name")
    joined = c.join(per_channel, ["cmts_id", "channel_name"], "inner")
    return joined.groupBy(*SERVICE_GROUP).agg(
        F.min("channel_name").alias("ref_chan"),
        F.sum("pairs").cast("bigint").alias("uchc"),
        F.min("fiber_node").alias("fiber_node"),
    )


def _capability_flags(attributes: DataFrame) -> DataFrame:
    """One row per MAC address with a flag per known capability."""
    return attributes.groupBy(F.col("macaddr").alias("cm_mac")).agg(
        *[F.bool_or(F.col("base_capability") == F.lit(c)).alias(c) for c in CAPABILITIES])


def _group_modems(day_readings: DataFrame, config: DataFrame, by: Sequence[str]) -> DataFrame:
    """Distinct (facts MAC domain, configured group, modem) of the day's readings."""
    facts = day_readings.where(F.col("cable_mac").isNotNull() & (F.col("cable_mac") != F.lit("")))
    cfg = config.select("cmts_id", "channel_name", "sg_id").distinct()
    pairs = facts.select(*by, "cmts_id", "cable_mac", "channel_name", "cm_mac").join(
        cfg, ["cmts_id", "channel_name"], "inner")
    return pairs.select(*by, *SERVICE_GROUP, "cm_mac").distinct()


def modem_counts(
    day_readings: DataFrame, config: DataFrame, attributes: DataFrame, by: Sequence[str] = (),
) -> DataFrame:
    """Distinct modems per service group, split by DOCSIS capability.

    ``day_readings`` are the modem channel readings of the chosen day. The
    four distinct counts are computed from one row per (group, modem), so
    Spark needs no ``Expand`` of the readings.
    """
    modems = _group_modems(day_readings, config, by)
    flagged = modems.join(_capability_flags(attributes), "cm_mac", "left")
    present = F.col("cm_mac").isNotNull()
    counts = flagged.groupBy(*by, *SERVICE_GROUP).agg(
        F.count("cm_mac").alias("us_cm_count"),
        *[F.count_if(present & F.coalesce(F.col(c), F.lit(False))).alias(f"{c}_cm_count")
          for c in CAPABILITIES],
    )
    return counts.join(service_group_size(config), list(MAC_DOMAIN), "left")


def approx_modems_per_sg(day_readings: DataFrame, config: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct modems per service group."""
    facts = day_readings.where(F.col("cable_mac").isNotNull() & (F.col("cable_mac") != F.lit("")))
    cfg = config.select("cmts_id", "channel_name", "sg_id").distinct()
    pairs = facts.select("cmts_id", "cable_mac", "channel_name", "cm_mac").join(
        cfg, ["cmts_id", "channel_name"], "inner")
    return pairs.groupBy(*SERVICE_GROUP).agg(
        F.approx_count_distinct("cm_mac", rsd).cast("double").alias("est_modems"))


def downstream_modem_count(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum of service-group modem counts per MAC domain (a modem in two groups counts twice)."""
    return (counts.where(F.col("cmts_id").isNotNull() & F.col("cable_mac").isNotNull())
            .groupBy(*by, *MAC_DOMAIN).agg(F.sum("us_cm_count").cast("bigint").alias("ds_cm_count")))


def modem_reference_channel(readings: DataFrame) -> DataFrame:
    """Smallest channel name per modem over all history."""
    return readings.groupBy(*MAC_DOMAIN, "cm_mac").agg(F.min("channel_name").alias("ref_chan"))


def current_channel_nodes(phy: DataFrame) -> DataFrame:
    """Upstream channel-to-node rows of the latest physical snapshot."""
    latest = latest_snapshot(phy, "last_update_time")
    return latest.where(F.col("direction") == F.lit("UP")).select(
        "cmts_id", F.col("channel_name").alias("ref_chan"), "fiber_node")


def channel_node_fanout(current: DataFrame) -> DataFrame:
    """Channels feeding at least two distinct nodes in the latest snapshot."""
    nodes = current.where(F.col("fiber_node").isNotNull()).groupBy("cmts_id", "ref_chan").agg(
        F.sort_array(F.collect_set("fiber_node")).alias("nodes"))
    return (nodes.withColumn("node_count", F.size("nodes").cast("bigint"))
            .where(F.col("node_count") >= 2).select("cmts_id", "ref_chan", "node_count", "nodes"))


def modems_in_two_groups(readings: DataFrame, config: DataFrame) -> DataFrame:
    """Modem-days reported on channels of two or more configured service groups."""
    cfg = config.select("cmts_id", "channel_name",
                        F.col("cable_mac").alias("cfg_mac"), "sg_id").distinct()
    pairs = (readings.where(F.col("cm_mac").isNotNull())
             .select("ptime", "cm_mac", "cmts_id", "channel_name")
             .join(cfg, ["cmts_id", "channel_name"], "inner")
             .select("ptime", "cm_mac", "cmts_id", "cfg_mac", "sg_id").distinct())
    return (pairs.groupBy("ptime", "cm_mac").agg(
                F.count(F.lit(1)).alias("groups"), F.count_distinct("cmts_id").alias("cmts_count"))
            .where(F.col("groups") >= 2))


def unmatched_attributes(readings: DataFrame, attributes: DataFrame) -> DataFrame:
    """Modems with no exact attributes row, and whether a case-insensitive one exists."""
    modems = readings.where(F.col("cm_mac").isNotNull()).select("cm_mac").distinct()
    exact = attributes.where(F.col("macaddr").isNotNull()).select(F.col("macaddr").alias("cm_mac"))
    missing = modems.join(exact, "cm_mac", "left_anti")
    folded = attributes.where(F.col("macaddr").isNotNull()).groupBy(
        F.lower("macaddr").alias("folded")).agg(
        F.min("base_capability").alias("capability"), F.lit(True).alias("case_match"))
    out = missing.join(folded, F.lower(missing["cm_mac"]) == folded["folded"], "left")
    return out.select("cm_mac", F.coalesce("case_match", F.lit(False)).alias("case_match"),
                      "capability")


def sg_subscriber_load(util: DataFrame, counts: DataFrame) -> DataFrame:
    """Weekly peak per 100 modems, ranked for node splitting.

    The ranking is global; no task holds all groups.
    """
    pairs = util.join(counts.select(*SERVICE_GROUP, "us_cm_count"), list(SERVICE_GROUP), "inner")
    pairs = pairs.where(F.col("us_cm_count") > 0).withColumn(
        "util_per_100_modems", F.lit(100.0) * F.col("us_max_util") / F.col("us_cm_count"))
    order = [F.desc_nulls_last("util_per_100_modems"), *map(F.asc_nulls_last, UPSTREAM_GROUP)]
    return ranked(pairs.select(*UPSTREAM_GROUP, "us_max_util", "us_cm_count", "util_per_100_modems"), order, "rank")


def capability_mix_per_node(
    day_readings: DataFrame, node_map: DataFrame, attributes: DataFrame,
) -> DataFrame:
    """DOCSIS capability mix of the modems each fiber node serves on a day."""
    nodes = node_map.select("cmts_id", "channel_name", "fiber_node").distinct()
    served = (day_readings.select("cmts_id", "channel_name", "cm_mac")
              .join(nodes, ["cmts_id", "channel_name"], "inner")
              .where(F.col("fiber_node").isNotNull())
              .select("fiber_node", "cmts_id", "cm_mac").distinct())
    flags = _capability_flags(attributes).withColumn("has_attributes", F.lit(True))
    flagged = served.join(flags, "cm_mac", "left")
    present = F.col("cm_mac").isNotNull()
    known = F.lit(False)
    for c in CAPABILITIES:
        known = known | F.coalesce(F.col(c), F.lit(False))
    return flagged.groupBy("fiber_node", "cmts_id").agg(
        F.count("cm_mac").alias("modems"),
        *[F.count_if(present & F.coalesce(F.col(c), F.lit(False))).alias(c) for c in CAPABILITIES],
        F.count_if(present & ~known).alias("unknown"),
    )



def modem_locations(readings: DataFrame, config: DataFrame) -> DataFrame:
    """``(cm_mac, cmts_id, cable_mac, sg_id, ptime)``: the configured service groups of each modem's channels by day."""
    listed = config.select(*SERVICE_GROUP, "channel_name").distinct()
    used = readings.select("cm_mac", "ptime", "cmts_id", "channel_name").dropna().distinct()
    return used.join(listed, ["cmts_id", "channel_name"]).select("cm_mac", *SERVICE_GROUP, "ptime").distinct()
