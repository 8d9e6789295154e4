"""Service-group utilization: hourly peaks and the figures built on them.

Everything starts from one aggregation, the hourly peak per group and clock
hour. It is computed with partial (map-side) aggregation, so a hot service
group is reduced to at most one row per hour on every mapper before any
shuffle; later steps work on those few rows per group.
"""

from __future__ import annotations

import datetime as dt

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cablescope.functions.expressions import (
    date_literal,
    exact_mean,
    hour_start,
    iso_timestamp,
    week_start,
)
from cablescope.functions.joins import join_null_safe
from cablescope.operators.filters import TimeLike, date_range, trailing_window
from cablescope.schemas import DOWNSTREAM_GROUP, SERVICE_GROUP, UPSTREAM_GROUP

UTIL = "scqam_utilization"


def hourly_peaks(samples: DataFrame, keys: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Per group and clock hour: peak utilization, last sample time, sample count."""
    return (
        samples.groupBy(*by, *keys, hour_start("start_time").alias("hour_start"))
        .agg(
            F.max(UTIL).alias("peak_util"),
            F.max("start_time").alias("last_sample"),
            F.count(F.lit(1)).alias("sample_count"),
        )
    )


def summarize_hours(
    peaks: DataFrame, keys: Sequence[str], prefix: str, threshold: float = 80.0,
    by: Sequence[str] = (),
) -> DataFrame:
    """Weekly figures over hourly peaks: max, mean, hours above, hours reported."""
    return peaks.groupBy(*by, *keys).agg(
        F.max("peak_util").alias(f"{prefix}_max_util"),
        exact_mean("peak_util").alias(f"{prefix}_avg_util"),
        F.count_if(F.col("peak_util") > F.lit(threshold)).alias(f"{prefix}_above_thresh"),
        F.count("peak_util").alias(f"{prefix}_total_count"),
        iso_timestamp(F.max("last_sample")).alias("iso_time_s"),
    )


def upstream_utilization(samples: DataFrame, as_of: TimeLike, threshold: float = 80.0) -> DataFrame:
    """Upstream load per service group over the seven days up to ``as_of``."""
    window = trailing_window(samples, as_of)
    return summarize_hours(hourly_peaks(window, UPSTREAM_GROUP), UPSTREAM_GROUP, "us", threshold)


def downstream_utilization(samples: DataFrame, as_of: TimeLike, threshold: float = 80.0) -> DataFrame:
    """Downstream load per MAC domain over the seven days up to ``as_of``."""
    window = trailing_window(samples, as_of)
    return summarize_hours(hourly_peaks(window, DOWNSTREAM_GROUP), DOWNSTREAM_GROUP, "ds", threshold)


def channel_minislot_peak(facts: DataFrame, start, end, by: Sequence[str] = ()) -> DataFrame:
    """Peak daily minislot utilization per upstream channel, ptime in [start, end]."""
    rows = facts if start is None else date_range(facts, start, end)
    return rows.groupBy(*by, "cmts_id", "cable_mac", "channel_name").agg(
        F.max("ms_utilization").alias("ms_utilization"))


def group_minislot_peak(channel_peaks: DataFrame, config: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Channel peaks placed in service groups by the channel configuration.

    Channels missing from the configuration drop out; a channel listed under
    two groups counts in both. The configuration is deduplicated first so
    repeated rows cannot fan out the (large) fact side.
    """
    cfg = config.select("cmts_id", "cable_mac", "channel_name", "sg_id").distinct()
    placed = join_null_safe(channel_peaks, cfg, ["cmts_id", "cable_mac", "channel_name"], "inner")
    return (
        placed.where(F.col("cmts_id").isNotNull() & F.col("cable_mac").isNotNull()
                     & F.col("sg_id").isNotNull())
        .groupBy(*by, *SERVICE_GROUP)
        .agg(F.max("ms_utilization").alias("ms_utilization"))
    )


def sg_daily_peaks(samples: DataFrame, threshold: float = 80.0) -> DataFrame:
    """Daily busy hour per upstream group: peak hour, mean peak, hours above."""
    peaks = hourly_peaks(samples, UPSTREAM_GROUP)
    ordered = F.when(
        F.col("peak_util").isNotNull(),
        F.struct((-F.col("peak_util")).alias("neg_peak"), F.col("hour_start").alias("hour")),
    )
    return (
        peaks.groupBy(*UPSTREAM_GROUP, F.to_date("hour_start").alias("day"))
        .agg(
            F.max("peak_util").alias("busy_hour_util"),
            F.min_by("hour_start", ordered).alias("busy_hour"),
            exact_mean("peak_util").alias("avg_hourly_peak"),
            F.count_if(F.col("peak_util") > F.lit(threshold)).alias("hours_above_80"),
            F.count("peak_util").alias("hours_reported"),
        )
    )


def hour_of_week_profile(samples: DataFrame) -> DataFrame:
    """Mean and max hourly peak per group, weekday (1 = Monday) and hour."""
    peaks = hourly_peaks(samples, UPSTREAM_GROUP).where(F.col("peak_util").isNotNull())
    return (
        peaks.groupBy(
            *UPSTREAM_GROUP,
            (F.weekday("hour_start") + 1).alias("weekday"),
            F.hour("hour_start").alias("hour"),
        )
        .agg(
            exact_mean("peak_util").alias("avg_peak"),
            F.max("peak_util").alias("max_peak"),
            F.count(F.lit(1)).alias("weeks"),
        )
    )


def weekly_utilization(samples: DataFrame, threshold: float = 80.0) -> DataFrame:
    """Upstream weekly figures per calendar week (Monday 00:00, half-open).

    Samples without a time belong to no week and are left out.
    """
    peaks = hourly_peaks(samples.where(F.col("start_time").isNotNull()), UPSTREAM_GROUP).withColumn("week_start", week_start("hour_start"))
    return summarize_hours(peaks, UPSTREAM_GROUP, "us", threshold, by=("week_start",))


def _group_window(order: Column | str) -> Window:
    return Window.partitionBy(*UPSTREAM_GROUP).orderBy(order)


def week_over_week_utilization(samples: DataFrame, threshold: float = 80.0) -> DataFrame:
    """Change of each group's weekly load against the previous calendar week.

    The window runs over one row per group and week, never over samples.
    """
    weekly = weekly_utilization(samples, threshold)
    w = _group_window("week_start")
    prev = (
        weekly.withColumn("prev_week", F.lag("week_start").over(w))
        .withColumn("prev_avg_util", F.lag("us_avg_util").over(w))
        .withColumn("prev_above", F.lag("us_above_thresh").over(w))
    )
    return (
        prev.where(F.col("prev_week") == F.date_sub("week_start", 7))
        .select(
            *UPSTREAM_GROUP,
            "week_start",
            F.col("us_avg_util").alias("avg_util"),
            "prev_avg_util",
            (F.col("us_avg_util") - F.col("prev_avg_util")).alias("delta_avg"),
            F.col("us_above_thresh").alias("above"),
            "prev_above",
        )
    )


def consecutive_hot_weeks(samples: DataFrame, threshold: float = 80.0) -> DataFrame:
    """Longest run of consecutive calendar weeks with an hourly peak above threshold."""
    weekly = weekly_utilization(samples, threshold).where(F.col("us_above_thresh") > 0)
    week_no = (F.datediff("week_start", F.lit("1970-01-05").cast("date")) / 7).cast("bigint")
    islands = weekly.withColumn(
        "island", week_no - F.row_number().over(_group_window("week_start")))
    runs = islands.groupBy(*UPSTREAM_GROUP, "island").agg(
        F.count(F.lit(1)).alias("length"), F.max("week_start").alias("run_end"))
    best = runs.groupBy(*UPSTREAM_GROUP).agg(
        F.max(F.struct("length", "run_end")).alias("best"),
        F.sum("length").alias("hot_weeks"))
    return best.select(
        *UPSTREAM_GROUP,
        F.col("best.length").cast("int").alias("longest_run"),
        F.col("best.run_end").alias("run_end"),
        F.col("hot_weeks").cast("int").alias("hot_weeks"),
    )


def top_hot_service_groups(util: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` groups with most hours above threshold (a top-k report).

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps k
    rows); the rank is then numbered over those k rows only.
    """
    order = [
        F.col("us_above_thresh").desc(),
        F.col("us_max_util").desc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in UPSTREAM_GROUP],
    ]
    top = util.where(F.col("us_above_thresh") > 0).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        *UPSTREAM_GROUP, "us_max_util", "us_avg_util", "us_above_thresh", "us_total_count",
    )


def hub_utilization_rollup(util: DataFrame) -> DataFrame:
    """Per hub: groups, hot groups, max and mean load, hours above threshold."""
    return util.groupBy("hub_id").agg(
        F.count(F.lit(1)).alias("service_groups"),
        F.count_if(F.col("us_above_thresh") > 0).alias("hot_groups"),
        F.max("us_max_util").alias("max_util"),
        exact_mean("us_avg_util").alias("avg_of_avg_util"),
        F.sum("us_above_thresh").cast("bigint").alias("hours_above"),
    )


def stale_service_groups(samples: DataFrame, config: DataFrame, as_of: TimeLike, days: int = 7) -> DataFrame:
    """Configured groups without a sample in the window, with their last sample.

    One aggregation over the samples yields both the window test and the
    all-time last sample, so the sample table is scanned once.
    """
    from cablescope.functions.expressions import ntz_literal

    end = ntz_literal(as_of)
    in_window = F.col("start_time").between(end - F.expr(f"INTERVAL {int(days)} DAYS"), end)
    seen = samples.groupBy(*SERVICE_GROUP).agg(
        F.max("start_time").alias("last_seen"), F.count_if(in_window).alias("recent"))
    groups = (config.select(*SERVICE_GROUP)
              .where(F.col("cmts_id").isNotNull() & F.col("cable_mac").isNotNull()
                     & F.col("sg_id").isNotNull())
              .distinct())
    joined = groups.join(seen, list(SERVICE_GROUP), "left")
    return joined.where(F.coalesce(F.col("recent"), F.lit(0)) == 0).select(*SERVICE_GROUP, "last_seen")


def sample_gaps(samples: DataFrame, max_gap_minutes: int = 30) -> DataFrame:
    """Intervals between consecutive samples of a group longer than ``max_gap``.

    Samples are ordered within (group, day) partitions, so even a group that
    holds a large share of all samples is split into one task per day; each
    day's first sample is then paired with the previous day's last sample
    through a window over one row per group and day.
    """
    times = (samples.where(F.col("start_time").isNotNull())
             .select(*UPSTREAM_GROUP, "start_time").distinct()
             .withColumn("day", F.to_date("start_time")))
    day_w = Window.partitionBy(*UPSTREAM_GROUP, "day").orderBy("start_time")
    within = times.withColumn("prev", F.lag("start_time").over(day_w))
    days = times.groupBy(*UPSTREAM_GROUP, "day").agg(F.max("start_time").alias("day_last"))
    days = days.withColumn("prev_day_last", F.lag("day_last").over(_group_window("day")))
    firsts = join_null_safe(
        within.where(F.col("prev").isNull()).drop("prev"),
        days.select(*UPSTREAM_GROUP, "day", "prev_day_last"),
        [*UPSTREAM_GROUP, "day"], "inner",
    ).withColumnRenamed("prev_day_last", "prev")
    pairs = within.where(F.col("prev").isNotNull()).unionByName(firsts.select(*within.columns))
    diff = F.timestamp_diff("MICROSECOND", F.col("prev"), F.col("start_time"))
    return pairs.where(diff > F.lit(int(max_gap_minutes) * 60_000_000)).select(
        *UPSTREAM_GROUP,
        F.col("prev").alias("gap_start"),
        F.col("start_time").alias("gap_end"),
        F.floor(diff / F.lit(60_000_000)).cast("bigint").alias("gap_minutes"),
    )


def utilization_anomalies(samples: DataFrame, z: float = 3.0) -> DataFrame:
    """Hours whose peak lies more than ``z`` population deviations from the
    group's mean peak for that hour of day."""
    peaks = hourly_peaks(samples, UPSTREAM_GROUP).where(F.col("peak_util").isNotNull())
    w = Window.partitionBy(*UPSTREAM_GROUP, F.hour("hour_start"))
    scored = (peaks.withColumn("expected", F.avg("peak_util").over(w))
              .withColumn("sd", F.stddev_pop("peak_util").over(w)))
    return (
        scored.where((F.col("sd") > 0)
                     & (F.abs(F.col("peak_util") - F.col("expected")) > F.lit(z) * F.col("sd")))
        .select(*UPSTREAM_GROUP, "hour_start", "peak_util", "expected",
                ((F.col("peak_util") - F.col("expected")) / F.col("sd")).alias("z_score"))
    )


def capacity_exhaustion_eta(
    samples: DataFrame, origin: str = "2026-01-05", min_weeks: int = 3, full_load: float = 100.0,
) -> DataFrame:
    """Least-squares trend of weekly peaks and the week the trend reaches full load.

    A slope within rounding error of zero is flat, and a week after the year
    9999 can't be written as a date; both give no week.
    """
    weekly = weekly_utilization(samples).where(F.col("us_max_util").isNotNull())
    x = (F.datediff("week_start", date_literal(origin)) / 7).cast("double")
    fits = weekly.withColumn("x", x).groupBy(*UPSTREAM_GROUP).agg(
        F.count(F.lit(1)).alias("weeks"),
        F.regr_slope("us_max_util", "x").alias("slope"),
        F.regr_intercept("us_max_util", "x").alias("intercept"),
        F.max("x").alias("last_x"),
    ).where(F.col("weeks") >= min_weeks)
    rising = F.when(F.col("slope") > 1e-9, F.col("slope"))
    # Rounded to 6 decimals first so that float noise in the fit cannot move the week.
    x_star = F.ceil(F.round((F.lit(full_load) - F.col("intercept")) / rising, 6))
    last_week = (dt.date.max - dt.date.fromisoformat(origin)).days // 7
    eta = F.when(
        (x_star > F.col("last_x")) & (x_star <= last_week),
        F.date_add(date_literal(origin), (F.least(x_star, F.lit(last_week)) * 7).cast("int")),
    )
    return fits.select(*UPSTREAM_GROUP, "weeks", "slope", "intercept", eta.alias("eta_week"))


def approx_utilization_quantiles(samples: DataFrame, as_of: TimeLike, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p95/p99 of samples per group (rank error <= n/accuracy)."""
    rows = trailing_window(samples, as_of).where(F.col(UTIL).isNotNull())
    q = F.percentile_approx(UTIL, [0.5, 0.95, 0.99], accuracy)
    return rows.groupBy(*UPSTREAM_GROUP).agg(q.alias("q"), F.count(F.lit(1)).alias("samples")).select(
        *UPSTREAM_GROUP, F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
        F.col("q")[2].alias("p99"), "samples")


def sg_peak_forecast(samples: DataFrame, decay: float = 0.5) -> DataFrame:
    """Next week's hourly peak profile per group from all past weeks.

    For each weekday and hour, the forecast is an exponentially weighted mean
    of that slot's peaks (weight ``decay`` per week back), with the spread of
    those peaks as a simple band.
    """
    peaks = (hourly_peaks(samples, UPSTREAM_GROUP).where(F.col("peak_util").isNotNull())
             .withColumn("week_start", week_start("hour_start")))
    last = peaks.agg(F.max("week_start")).scalar()
    age = (F.datediff(last, F.col("week_start")) / 7).cast("int")
    slot = peaks.withColumn("w", F.pow(F.lit(decay), age)).groupBy(
        *UPSTREAM_GROUP,
        (F.weekday("hour_start") + 1).alias("weekday"),
        F.hour("hour_start").alias("hour"),
    ).agg(
        (F.sum(F.col("w") * F.col("peak_util")) / F.sum("w")).alias("forecast_peak"),
        F.min("peak_util").alias("low"),
        F.max("peak_util").alias("high"),
        F.count(F.lit(1)).alias("weeks_used"),
    )
    target = F.date_add(last, 7)
    return slot.select(
        *UPSTREAM_GROUP,
        target.alias("forecast_week"),
        "weekday", "hour", "forecast_peak", "low", "high", "weeks_used",
    )
