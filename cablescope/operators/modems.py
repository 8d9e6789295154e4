"""One current record per modem from all tables that know it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cablescope.operators.inventory import CAPABILITIES

_FIGURES = ("profile_max_bw_down", "profile_max_bw_up", "online_count", "reset_counts")


def _latest(column: str) -> Column:
    """The value of the latest day that has one, the largest of several."""
    return F.max(F.when(F.col("ptime").isNotNull() & F.col(column).isNotNull(), F.struct("ptime", column)))[column]


def modem_master_records(readings: DataFrame, profiles: DataFrame, status: DataFrame, attributes: DataFrame) -> DataFrame:
    """Days, CMTSs, profiles, counts and capability of every modem found in any of the tables.

    Each figure comes from the latest day that has one. ``cmts_ids`` are those
    of the modem's last day; a clone has several. ``capability`` is NULL if the
    attributes name none or more than one. The letter case of a MAC address
    does not matter; rows without a day only show that the modem exists.
    """
    def rows(df: DataFrame, mac: str) -> DataFrame:
        wanted = [c for c in ("ptime", "cmts_id", *_FIGURES, "base_capability") if c in df.columns]
        return df.where(F.col(mac).isNotNull()).select(F.lower(mac).alias("cm_mac"), *wanted)

    known = rows(readings, "cm_mac")
    for df, mac in ((profiles, "cm_mac"), (status, "cm_mac"), (attributes, "macaddr")):
        known = known.unionByName(rows(df, mac), allowMissingColumns=True)
    name = F.lower("base_capability")
    # By modem and day first: a day holds few CMTSs, a history would hold many.
    days = known.groupBy("cm_mac", "ptime").agg(
        F.collect_set("cmts_id").alias("cmts_ids"), *[F.max(c).alias(c) for c in _FIGURES],
        F.collect_set(F.when(name.isin(*CAPABILITIES), name)).alias("capabilities"))
    records = days.groupBy("cm_mac").agg(
        F.min("ptime").alias("first_day"), F.max("ptime").alias("last_day"), F.max_by("cmts_ids", "ptime").alias("cmts_ids"),
        _latest("profile_max_bw_down").alias("profile_down"), _latest("profile_max_bw_up").alias("profile_up"),
        _latest("online_count").alias("online_count"), _latest("reset_counts").alias("reset_counts"),
        F.max(F.when(F.col("online_count") > 0, F.col("ptime"))).alias("last_online"),
        F.max(F.when(F.col("ptime").isNull(), F.col("capabilities"))).alias("capabilities"))
    return records.select(
        "cm_mac", "first_day", "last_day", F.coalesce(F.array_sort("cmts_ids"), F.array().cast("array<string>")).alias("cmts_ids"),
        "profile_down", "profile_up", "online_count", "reset_counts", "last_online",
        F.when(F.size("capabilities") == 1, F.col("capabilities")[0]).alias("capability"))
