"""Service groups clustered by the shape of their weekly load.

Each group's profile is its mean hourly peak in each of the 168 hours of
the week, divided by the group's own mean so that groups are compared by
shape, not by level. Spark ML's k-means (distributed, seeded) groups the
profiles; the distance to the group's centre is computed with array
expressions on the executors.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cablescope.operators.utilization import hourly_peaks
from cablescope.schemas import UPSTREAM_GROUP

SLOTS = 168


def hour_of_week_shapes(samples: DataFrame) -> DataFrame:
    """One row per group: mean load and a 168-slot profile relative to it."""
    peaks = hourly_peaks(samples, UPSTREAM_GROUP).where(
        F.col("peak_util").isNotNull() & F.col("hour_start").isNotNull())
    slot = F.weekday("hour_start") * 24 + F.hour("hour_start")
    per_slot = peaks.groupBy(*UPSTREAM_GROUP, slot.alias("slot")).agg(F.avg("peak_util").alias("v"))
    profile = per_slot.groupBy(*UPSTREAM_GROUP).agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "v"))).alias("slots"),
        F.avg("v").alias("mean_load"))
    filled = F.transform(
        F.sequence(F.lit(0), F.lit(SLOTS - 1)),
        lambda s: F.coalesce(F.element_at(F.col("slots"), s), F.col("mean_load")))
    shape = F.transform(filled, lambda v: F.when(F.col("mean_load") > 0, v / F.col("mean_load"))
                        .otherwise(F.lit(0.0)))
    return profile.select(*UPSTREAM_GROUP, "mean_load", shape.alias("shape"))


def sg_load_clusters(samples: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 40) -> DataFrame:
    """Cluster label, distance to the cluster centre and busiest hour of week per group.

    ``max_iter`` is where the search starts; it is doubled until the centres settle.
    """
    shapes = hour_of_week_shapes(samples).withColumn("features", array_to_vector("shape"))
    means = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster")
    model = means.fit(shapes)
    while model.summary.numIter >= means.getMaxIter():  # stopped before the centres settled
        model = means.setMaxIter(2 * means.getMaxIter()).fit(shapes)
    centres = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in model.clusterCenters()])
    labelled = model.transform(shapes)
    centre = F.element_at(centres, F.col("cluster") + 1)
    distance = F.sqrt(F.aggregate(
        F.zip_with("shape", centre, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x))
    busiest = F.array_position("shape", F.array_max("shape")) - 1
    return labelled.select(
        *UPSTREAM_GROUP,
        F.col("cluster").cast("int").alias("cluster"),
        distance.alias("distance"),
        "mean_load",
        (F.floor(busiest / 24) + 1).cast("int").alias("peak_weekday"),
        (busiest % 24).cast("int").alias("peak_hour"),
    )
