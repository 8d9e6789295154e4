"""Where errors come from: shared plant, single homes, or load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cablescope.functions.expressions import exact_mean
from cablescope.operators.filters import DayLike, drop_rare_repeats
from cablescope.operators.health import DAY_COLUMNS, channel_health_status, cloned_modems, day_facts
from cablescope.schemas import SERVICE_GROUP

CHANNEL = ("cmts_id", "channel_name")


def fault_localization(
    readings: DataFrame, node_map: DataFrame, day: DayLike, min_modems: int = 5, min_share: float = 0.25,
) -> DataFrame:
    """For each modem with critical errors on a day, whether they come from the plant or from its home.

    First the modems tell on their channels: a channel is faulty if at least
    ``min_share`` of its modems, and of at least ``min_modems``, have critical
    errors on it. Then the channels tell on the modems: errors on a faulty
    channel are a plant fault. Clones say nothing about a channel.
    """
    facts = day_facts(readings, day).where(F.col("cm_mac").isNotNull())
    clones = cloned_modems(facts).select("cm_mac")
    critical = F.bool_or(F.col("channel_status") == "Critical").alias("critical")
    met = (channel_health_status(facts).dropna(subset=CHANNEL).join(clones, "cm_mac", "left_anti")
           .groupBy(*CHANNEL, "cm_mac").agg(critical))
    channels = met.groupBy(*CHANNEL).agg(F.count("*").alias("modems"), (F.count_if("critical") / F.count("*")).alias("share"))
    nodes = node_map.groupBy(*CHANNEL).agg(F.collect_set("fiber_node").alias("fed"))
    faulty = (F.col("modems") >= min_modems) & (F.col("share") >= min_share)
    hit = met.where("critical").join(channels, [*CHANNEL]).join(nodes, [*CHANNEL], "left")
    found = hit.groupBy("cm_mac").agg(
        F.count("*").alias("critical_channels"), F.count_if(faulty).alias("faulty_channels"), F.max("share").alias("worst_share"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("fed")))).alias("nodes"))
    scope = F.when(F.col("faulty_channels") > 0, "plant").otherwise("home").alias("scope")
    return found.select("cm_mac", "critical_channels", "faulty_channels", "worst_share", scope, "nodes")


def load_error_correlation(samples: DataFrame, readings: DataFrame, config: DataFrame, min_days: int = 3) -> DataFrame:
    """Whether signal errors rise with load in each upstream service group, over its days with both.

    Readings are counted per channel and day before they meet the groups, so a
    channel listed under two groups does not multiply them.
    """
    group = [*SERVICE_GROUP]
    load = (samples.dropna(subset=[*group, "start_time"]).groupBy(*group, F.to_date("start_time").alias("ptime"))
            .agg(F.max("scqam_utilization").alias("util")).where("util IS NOT NULL"))
    placed = readings.select(*DAY_COLUMNS).dropna(subset=[*CHANNEL, "ptime"])
    statuses = channel_health_status(drop_rare_repeats(placed, [*CHANNEL, "ptime"]))
    counted = statuses.groupBy(*CHANNEL, "ptime").agg(F.count("*").alias("n"), F.count_if(F.col("channel_status") != "Good").alias("bad"))
    listed = config.select(*group, "channel_name").dropna().distinct()
    errors = counted.join(listed, [*CHANNEL]).groupBy(*group, "ptime").agg((F.sum("bad") / F.sum("n")).alias("impaired"))
    constant = (F.min("util") == F.max("util")) | (F.min("impaired") == F.max("impaired"))
    spread = F.stddev_pop("util") * F.stddev_pop("impaired")
    return load.join(errors, [*group, "ptime"]).groupBy(*group).agg(
        F.count("*").alias("days"), exact_mean("util").alias("avg_util"), F.avg("impaired").alias("avg_impaired"),
        F.when(~constant, F.try_divide(F.covar_pop("util", "impaired"), spread)).alias("correlation")).where(F.col("days") >= min_days)
