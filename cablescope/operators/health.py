"""Daily modem and fiber-node health.

Every operator carries ``ptime`` so one plan can score one day or a whole
range of days.

The classification moves the readings once, to the task of their modem and
day. Repeats are removed there, clones are found and dropped, the status is
joined and the worst category taken. Readings without a modem are left out
before. A clone's readings of one day meet in one task, which sorts them, on
disk if need be. A hot CMTS does not skew any of this, because the key is the
modem.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cablescope.functions.expressions import CATEGORY_RANK, clip
from cablescope.functions.joins import anti_join_null_safe, join_null_safe
from cablescope.functions.ranking import ranked
from cablescope.operators.filters import DayLike, day_slice, drop_rare_repeats
from cablescope.session import stored

DAY_COLUMNS = (
    "ptime", "path_2", "cmts_id", "cm_mac", "channel_name", "cer_max", "ccer_max",
    "snr_min", "tx_max", "partial_service",
)
CATEGORIES = ("Good", "Warning", "Critical", "Offline")
NO_PARTIAL = "none(0)"


def day_facts(readings: DataFrame, first: DayLike, last: DayLike | None = None) -> DataFrame:
    """The day's channel readings, cut to ten columns, exact repeats removed."""
    return day_slice(readings, first, last).select(*DAY_COLUMNS).distinct()


def modem_facts(readings: DataFrame, first: DayLike, last: DayLike | None = None) -> DataFrame:
    """``day_facts`` of known modems, those of a modem and day in one partition."""
    rows = day_slice(readings, first, last).where(F.col("cm_mac").isNotNull())
    rest = [c for c in DAY_COLUMNS if c != "channel_name"]
    return drop_rare_repeats(rows.select("channel_name", *rest), ["cm_mac", "ptime"])


def cloned_modems(facts: DataFrame, max_rows: int = 8) -> DataFrame:
    """MACs with more than ``max_rows`` distinct readings on a day."""
    return (facts.where(F.col("cm_mac").isNotNull())
            .groupBy("ptime", "cm_mac")
            .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("cmts_id").alias("cmts_count"))
            .where(F.col("row_count") > max_rows))


def channel_status(cer: Column, ccer: Column, critical=(1.0, 50.0), warning=(0.25, 5.0)) -> Column:
    """Critical above the first limits, else Warning above the second, else Good.

    Limits are strict and a NULL rate trips nothing.
    """
    return (F.when((cer > critical[0]) | (ccer > critical[1]), F.lit("Critical"))
            .when((cer > warning[0]) | (ccer > warning[1]), F.lit("Warning"))
            .otherwise(F.lit("Good")))


def channel_health_status(facts: DataFrame) -> DataFrame:
    return facts.withColumn("channel_status", channel_status(F.col("cer_max"), F.col("ccer_max")))


def _label(rank: Column) -> Column:
    expr = F.lit(None).cast("string")
    for name, r in CATEGORY_RANK.items():
        expr = F.when(rank == F.lit(r), F.lit(name)).otherwise(expr)
    return expr


def _rank(category: Column) -> Column:
    expr = F.lit(None).cast("int")
    for name, r in CATEGORY_RANK.items():
        expr = F.when(category == F.lit(name), F.lit(r)).otherwise(expr)
    return expr


def modem_day_summary(statuses: DataFrame, max_rows: int = 8, **more: Column) -> DataFrame:
    """One summary per modem and day, clones removed.

    A clone loses every reading of its day, so clone removal folds into the
    summary itself: one aggregation per (cm_mac, ptime) also counts the
    distinct readings, and modem-days above ``max_rows`` are dropped.
    ``more`` are further aggregates to keep.
    """
    return kept_modems(_modem_days(statuses, *[c.alias(name) for name, c in more.items()]), max_rows, [*more])


def _modem_days(statuses: DataFrame, *more: Column) -> DataFrame:
    return statuses.groupBy("cm_mac", "ptime").agg(
        F.count(F.lit(1)).alias("readings"),
        _label(F.max(_rank(F.col("channel_status")))).alias("category"),
        F.when(F.bool_or(~F.col("partial_service").eqNullSafe(F.lit(NO_PARTIAL))), F.lit("Present"))
        .otherwise(F.lit(NO_PARTIAL)).alias("partial_service"),
        F.min("channel_name").alias("channel_name"),
        F.max("tx_max").alias("tx_max"),
        *more,
    )


def modem_days(readings: DataFrame, first: DayLike, last: DayLike | None = None) -> DataFrame:
    """One summary per modem and day, clones and the NULL modem included.

    ``readings`` counts the distinct readings, ``fact_rows`` all of them, so
    both the classification and the run metrics follow from these rows.
    """
    facts = day_slice(readings, first, last).groupBy(*DAY_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return _modem_days(channel_health_status(facts), F.sum("copies").alias("fact_rows"))


def kept_modems(days: DataFrame, max_rows: int = 8, more: Sequence[str] = ()) -> DataFrame:
    """The modem-days that get a category: no clones, no NULL modem."""
    kept = days.where(F.col("cm_mac").isNotNull() & (F.col("readings") <= max_rows))
    return kept.select("cm_mac", "ptime", "category", "partial_service", "channel_name", "tx_max", *more)


def status_rows(status: DataFrame, first: DayLike, last: DayLike | None = None) -> DataFrame:
    """The day's status rows of known modems, exact repeats removed, those of a modem and day in one partition."""
    cols = ("ptime", "cm_mac", "cmts_id", "online_count", "reset_counts")
    rows = day_slice(status, first, last).where(F.col("cm_mac").isNotNull())
    return drop_rare_repeats(rows.select(*cols), ["cm_mac", "ptime"])


def classify(summary: DataFrame, status: DataFrame, max_resets: int = 3, more: Sequence[str] = ()) -> DataFrame:
    """Combine channel health, partial service and status into a final category.

    First rule that applies: Offline if no online poll; Critical on too many
    resets or partial service; else the channel category. A missing online
    count counts as online and missing resets as none. ``more`` names further
    columns of ``summary`` to keep.
    """
    joined = summary.join(status, ["cm_mac", "ptime"], "left")
    final = (F.when(F.col("online_count") == 0, F.lit("Offline"))
             .when((F.col("reset_counts") > max_resets)
                   | (F.col("partial_service") == F.lit("Present")), F.lit("Critical"))
             .otherwise(F.col("category")))
    return joined.select(
        "cm_mac", "ptime", final.alias("category"), "partial_service", "channel_name", "tx_max",
        "cmts_id", "online_count", "reset_counts", *more)


def classified_modems(
    readings: DataFrame, status: DataFrame, first: DayLike, last: DayLike | None = None,
    max_rows: int = 8, max_resets: int = 3,
) -> DataFrame:
    """Daily modem classification over [first, last]."""
    summary = modem_day_summary(channel_health_status(modem_facts(readings, first, last)), max_rows)
    return classify(summary, status_rows(status, first, last), max_resets)


def node_map_rows(node_map: DataFrame) -> DataFrame:
    return node_map.select("cmts_id", "channel_name", "fiber_node").distinct()


def modem_worst_category(classified: DataFrame, node_map: DataFrame) -> DataFrame:
    """Worst category per modem and day, placed on every node its channel feeds.

    Critical > Warning > Offline > Good. A channel feeding k nodes puts the
    modem on k rows; unmapped modems keep a NULL node.
    """
    mapped = join_null_safe(
        classified.select("cm_mac", "ptime", "cmts_id", "channel_name", "category"),
        node_map_rows(node_map), ["cmts_id", "channel_name"], "left")
    # Bounded window: after clone removal a modem-day has a handful of rows.
    worst = F.max(_rank(F.col("category"))).over(Window.partitionBy("cm_mac", "ptime"))
    return mapped.select(
        "cm_mac", "ptime", "fiber_node", "cmts_id", _label(worst).alias("category")).distinct()


def unmapped_modems(classified: DataFrame, node_map: DataFrame) -> DataFrame:
    """Classified rows whose channel feeds no known node."""
    rows = anti_join_null_safe(classified, node_map_rows(node_map), ["cmts_id", "channel_name"])
    return rows.select("cm_mac", "ptime", "cmts_id", "channel_name", "category").distinct()


def node_category_counts(worst: DataFrame) -> DataFrame:
    """Modems per fiber node, CMTS and day in each worst category."""
    rows = worst.where(F.col("fiber_node").isNotNull() & F.col("cmts_id").isNotNull())
    counts = rows.groupBy("ptime", "fiber_node", "cmts_id").agg(
        *[F.count_if(F.col("category") == F.lit(c)).alias(c.lower()) for c in CATEGORIES])
    return counts.withColumn(
        "total_modems", F.col("good") + F.col("warning") + F.col("critical") + F.col("offline"))


def score_nodes(counts: DataFrame, weights: Sequence[float] = (45.0, 25.0, 30.0)) -> DataFrame:
    """Health score relative to the day's largest node, and attention priority; no task holds all nodes of a day."""
    wc, ww, ws = weights
    counts = stored(counts, "node-counts")
    largest = counts.groupBy("ptime").agg(F.max("total_modems").alias("largest"))
    c, w, t = F.col("critical"), F.col("warning"), F.col("total_modems")
    scored = (
        counts.join(largest, "ptime")
        .withColumn("critical_rate", c / t)
        .withColumn("warning_rate", w / t)
        .withColumn("node_size_amplified", (c + w) * (t / F.col("largest")))
        .withColumn("health_score", clip(
            F.lit(100.0) - F.lit(wc) * F.col("critical_rate") - F.lit(ww) * F.col("warning_rate")
            - F.lit(ws) * (F.col("node_size_amplified") / t), 0.0, 100.0))
    )
    return ranked(scored.drop("largest"), ["health_score", "fiber_node", "cmts_id"], "attention_priority", by=["ptime"])


REPORT_COLUMNS = (
    "fiber_node", "cmts_id", "good", "warning", "critical", "offline", "total_modems",
    "critical_rate", "warning_rate", "node_size_amplified", "health_score", "attention_priority",
)


def node_health(
    readings: DataFrame, status: DataFrame, node_map: DataFrame, first: DayLike,
    last: DayLike | None = None,
) -> DataFrame:
    """Node ranking per day over [first, last], with ``ptime``."""
    return rank_nodes(classified_modems(readings, status, first, last), node_map)


def rank_nodes(classified: DataFrame, node_map: DataFrame) -> DataFrame:
    """Node ranking per day from classified modems, with ``ptime``."""
    counts = node_category_counts(modem_worst_category(classified, node_map))
    return score_nodes(counts).select("ptime", *REPORT_COLUMNS)


def node_signal_summary(statuses: DataFrame, node_map: DataFrame) -> DataFrame:
    """SNR, transmit power and status shares of each node's channel readings."""
    pairs = statuses.join(node_map_rows(node_map), ["cmts_id", "channel_name"], "inner").where(
        F.col("fiber_node").isNotNull())
    n = F.count(F.lit(1))
    return pairs.groupBy("fiber_node", "cmts_id").agg(
        n.alias("readings"),
        F.avg("snr_min").alias("avg_snr"),
        F.min("snr_min").alias("min_snr"),
        F.max("tx_max").alias("max_tx"),
        (F.count_if(F.col("channel_status") == "Critical") / n).alias("critical_share"),
        (F.count_if(F.col("channel_status") == "Warning") / n).alias("warning_share"),
    )


def approx_node_snr_quantiles(facts: DataFrame, node_map: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p10/p50 of SNR readings per node (rank error <= n/accuracy)."""
    pairs = (facts.select("cmts_id", "channel_name", "snr_min")
             .join(node_map.select("cmts_id", "channel_name", "fiber_node"),
                   ["cmts_id", "channel_name"], "inner")
             .where(F.col("fiber_node").isNotNull() & F.col("snr_min").isNotNull()))
    q = F.percentile_approx("snr_min", [0.1, 0.5], accuracy)
    return pairs.groupBy("fiber_node", "cmts_id").agg(
        q.alias("q"), F.count(F.lit(1)).alias("readings"), F.min("snr_min").alias("min_snr"),
    ).select("fiber_node", "cmts_id", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
             "readings", "min_snr")


def reset_storms(status: DataFrame, max_resets: int = 3) -> DataFrame:
    """Reboot load per CMTS and day."""
    rows = status.select("ptime", "cm_mac", "cmts_id", "online_count", "reset_counts").distinct()
    online = F.coalesce(F.col("online_count") != 0, F.lit(True))
    return rows.groupBy("cmts_id", "ptime").agg(
        F.count_distinct("cm_mac").alias("modems"),
        F.sum("reset_counts").cast("bigint").alias("total_resets"),
        F.count_distinct(F.when((F.col("reset_counts") > max_resets) & online, F.col("cm_mac")))
        .alias("over_limit"),
        F.count_distinct(F.when(F.col("online_count") == 0, F.col("cm_mac"))).alias("offline"),
    )


def partial_service_modems(readings: DataFrame) -> DataFrame:
    """Modems in partial service per MAC domain and day; unknown states apart."""
    ps = F.col("partial_service")
    per_modem = readings.groupBy("cmts_id", "cable_mac", "ptime", "cm_mac").agg(
        F.bool_or(ps.isNotNull() & (ps != F.lit(NO_PARTIAL))).alias("partial"),
        F.bool_or(ps.isNull()).alias("unknown"))
    present = F.col("cm_mac").isNotNull()
    return per_modem.groupBy("cmts_id", "cable_mac", "ptime").agg(
        F.count("cm_mac").alias("modems"),
        F.count_if(present & F.col("partial")).alias("partial"),
        F.count_if(present & F.col("unknown") & ~F.col("partial")).alias("unknown"),
    )


def daily_modem_churn(readings: DataFrame) -> DataFrame:
    """Modems that appeared or disappeared per CMTS from one day to the next.

    Each reading tells that its modem is there on its day, and was there
    before the next one. A modem's readings at a CMTS meet in one task, where
    both are combined; no scan has to remember the modems that it has seen.
    """
    seen = readings.where(F.col("cm_mac").isNotNull()).select("cmts_id", "ptime", "cm_mac").repartition("cmts_id", "cm_mac")
    both = seen.select("cmts_id", "ptime", "cm_mac", F.explode(F.array(F.lit(0), F.lit(1))).alias("later"))
    tagged = both.groupBy("cmts_id", F.date_add("ptime", F.col("later")).alias("day"), "cm_mac").agg(
        F.bool_or(F.col("later") == 0).alias("now"), F.bool_or(F.col("later") == 1).alias("before"))
    days = readings.select(F.col("ptime").alias("day")).where(F.col("day").isNotNull()).distinct()
    # Days whose previous calendar day has rows anywhere (one row per calendar day).
    comparable = days.select(F.date_add("day", 1).alias("day"))
    counts = tagged.join(comparable, "day", "left_semi").groupBy("cmts_id", "day").agg(
        F.count_if("now").alias("present"),
        F.count_if(F.col("now") & ~F.col("before")).alias("appeared"),
        F.count_if(~F.col("now") & F.col("before")).alias("disappeared"),
    )
    return counts


def repeat_critical_modems(classified: DataFrame, min_days: int = 3) -> DataFrame:
    """Modems Critical on at least ``min_days`` days of the classified range."""
    per_day = classified.groupBy("cm_mac", "ptime").agg(
        F.bool_or(F.col("category") == "Critical").alias("critical"),
        F.bool_or(F.col("category") == "Offline").alias("offline"),
        F.max("tx_max").alias("tx"))
    return (per_day.groupBy("cm_mac").agg(
                F.count_if("critical").alias("critical_days"),
                F.count_if("offline").alias("offline_days"),
                F.max("tx").alias("max_tx"))
            .where(F.col("critical_days") >= min_days))


def cmts_health_rollup(report: DataFrame) -> DataFrame:
    """Daily totals and average node health per CMTS."""
    return report.groupBy("cmts_id").agg(
        F.count(F.lit(1)).alias("nodes"),
        *[F.sum(c).cast("bigint").alias(c)
          for c in ("good", "warning", "critical", "offline", "total_modems")],
        F.avg("health_score").alias("avg_score"),
        F.min("attention_priority").alias("worst_priority"),
    )


def node_health_trend(history: DataFrame) -> DataFrame:
    """Day-over-day change of a node's score and priority (one row per node-day)."""
    w = Window.partitionBy("fiber_node", "cmts_id").orderBy("ptime")
    prev = (history.withColumn("prev_day", F.lag("ptime").over(w))
            .withColumn("prev_score", F.lag("health_score").over(w))
            .withColumn("prev_priority", F.lag("attention_priority").over(w)))
    return prev.where(F.col("prev_day") == F.date_sub("ptime", 1)).select(
        "ptime", "fiber_node", "cmts_id", F.col("health_score").alias("score"), "prev_score",
        (F.col("health_score") - F.col("prev_score")).alias("delta"),
        F.col("attention_priority").alias("priority"), "prev_priority")


def persistent_attention_nodes(history: DataFrame, k: int = 10, min_days: int = 3) -> DataFrame:
    """Nodes among the day's top-k priorities on at least ``min_days`` days."""
    top = history.where(F.col("attention_priority") <= k)
    return (top.groupBy("fiber_node", "cmts_id").agg(
                F.count(F.lit(1)).alias("days_in_top"),
                F.min("health_score").alias("worst_score"),
                F.max("ptime").alias("last_day"))
            .where(F.col("days_in_top") >= min_days))


def sampled_modem_days(readings: DataFrame, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """All readings of a reproducible uniform sample of modem-days.

    Whether a modem-day is kept depends only on (cm_mac, ptime, seed)
    through a 64-bit hash, so the sample is the same for any partitioning and
    needs no shuffle at all.
    """
    scale = 1 << 53
    u = F.pmod(F.xxhash64(F.col("cm_mac"), F.col("ptime"), F.lit(int(seed))), F.lit(scale)) / F.lit(float(scale))
    return readings.where(F.col("cm_mac").isNotNull() & (u < F.lit(float(fraction))))
