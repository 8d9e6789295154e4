"""Risk that a modem turns Critical or Offline tomorrow.

Per modem and day, the day's signal (worst error rates, lowest SNR, highest
transmit power, channel count), status (resets, offline) and classification
are summarized; rolling seven-day features come from a window over each
modem's own days (a few dozen rows per modem). The label of a day is whether
the modem was Critical or Offline on the next calendar day. A logistic
regression (Spark ML, distributed) is fitted on the labelled days of the history
before the scoring day (28 days by default) and scores the modems seen on that day.

A modem without any reading of a signal value gets that value's mean over the
labelled days, and a feature of its own says that it was missing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cablescope.operators import health as H
from cablescope.session import stored

FEATURES = (
    "bad_today", "critical_days_7d", "offline_days_7d", "warning_days_7d", "resets_7d",
    "max_cer_7d", "max_ccer_7d", "min_snr_7d", "max_tx_7d", "snr_drop", "channels",
    "no_cer", "no_ccer", "no_snr", "no_tx",
)
#: Signal features and the features that say that they were missing.
MISSING = {"max_cer_7d": "no_cer", "max_ccer_7d": "no_ccer", "min_snr_7d": "no_snr", "max_tx_7d": "no_tx"}


def modem_days(readings: DataFrame, status: DataFrame, first, last) -> DataFrame:
    """One row per modem and day with that day's signal, status and category."""
    signal = {
        "cer": F.max("cer_max"), "ccer": F.max("ccer_max"), "snr": F.min("snr_min"), "tx": F.max("tx_max"),
        "channels": F.count_if(F.col("channel_name").isNotNull() & (F.col("nth") == 1))}
    channel = Window.partitionBy("cm_mac", "ptime", "channel_name").orderBy("cm_mac")
    facts = H.modem_facts(readings, first, last).withColumn("nth", F.row_number().over(channel))
    summary = H.modem_day_summary(H.channel_health_status(facts), **signal)
    classified = H.classify(summary, H.status_rows(status, first, last), more=[*signal])
    # A modem with several status rows has as many classified rows, all with the same signal.
    return classified.groupBy("cm_mac", "ptime").agg(
        *[F.max(c).alias(c) for c in signal],
        F.bool_or(F.col("category") == "Critical").alias("critical"),
        F.bool_or(F.col("category") == "Offline").alias("offline"),
        F.bool_or(F.col("category") == "Warning").alias("warning"),
        F.coalesce(F.sum("reset_counts"), F.lit(0)).alias("resets"))


def risk_features(days: DataFrame) -> DataFrame:
    """Rolling seven-day features and the next-day label per modem and day."""
    day_no = F.datediff("ptime", F.lit("1970-01-01").cast("date"))
    w7 = Window.partitionBy("cm_mac").orderBy("day_no").rangeBetween(-6, 0)
    nxt = Window.partitionBy("cm_mac").orderBy("day_no")
    bad = F.col("critical") | F.col("offline")
    f = (days.withColumn("day_no", day_no)
         .withColumn("bad_today", bad.cast("double"))
         .withColumn("critical_days_7d", F.sum(F.col("critical").cast("double")).over(w7))
         .withColumn("offline_days_7d", F.sum(F.col("offline").cast("double")).over(w7))
         .withColumn("warning_days_7d", F.sum(F.col("warning").cast("double")).over(w7))
         .withColumn("resets_7d", F.sum(F.col("resets").cast("double")).over(w7))
         .withColumn("max_cer_7d", F.max("cer").over(w7))
         .withColumn("max_ccer_7d", F.max("ccer").over(w7))
         .withColumn("min_snr_7d", F.min("snr").over(w7))
         .withColumn("max_tx_7d", F.max("tx").over(w7))
         .withColumn("snr_drop", F.avg("snr").over(w7) - F.col("snr"))
         .withColumn("channels", F.col("channels").cast("double"))
         .withColumn("next_day_no", F.lead("day_no").over(nxt))
         .withColumn("next_bad", F.lead(bad).over(nxt)))
    label = F.when(F.col("next_day_no") == F.col("day_no") + 1, F.col("next_bad").cast("double"))
    f = f.withColumns({flag: F.col(c).isNull().cast("double") for c, flag in MISSING.items()})
    filled = [F.col(c) if c in MISSING else F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in FEATURES]
    return f.select("cm_mac", "ptime", *filled, label.alias("label"))


def fit_risk_model(train: DataFrame):
    """What turns features into a scaled vector, and a logistic regression on it, from the rows with a label."""
    labelled = train.where(F.col("label").isNotNull())
    means = labelled.agg(*[F.avg(c).alias(c) for c in MISSING]).first()
    filled = ", ".join(f"coalesce({c}, {means[c] or 0.0}D) AS usual_{c}" for c in MISSING)
    scaler = Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, {filled} FROM __THIS__"),
        VectorAssembler(inputCols=[f"usual_{c}" if c in MISSING else c for c in FEATURES], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features")]).fit(labelled)
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50,
                               regParam=0.01).fit(scaler.transform(labelled))
    return scaler, model


def score(features: DataFrame, scaler, model) -> DataFrame:
    scored = model.transform(scaler.transform(features))
    return scored.withColumn("risk", vector_to_array("probability")[1])


def modem_degradation_risk(
    readings: DataFrame, status: DataFrame, day, history_days: int = 28,
) -> DataFrame:
    """Risk per modem seen on ``day`` of being Critical or Offline the next day."""
    last = dt.date.fromisoformat(str(day))
    first = last - dt.timedelta(days=history_days)
    # Features feed both the fit and the scoring, so they are computed once.
    feats = stored(risk_features(modem_days(readings, status, first, last)), "risk-features")
    train = feats.where(F.col("ptime") < F.lit(last.isoformat()).cast("date"))
    scaler, model = fit_risk_model(train)
    today = feats.where(F.col("ptime") == F.lit(last.isoformat()).cast("date"))
    out = score(today, scaler, model).select(
        "cm_mac", F.col("ptime").alias("day"), "risk", "bad_today", "critical_days_7d",
        "offline_days_7d", "resets_7d", "min_snr_7d", "max_cer_7d")
    return out
