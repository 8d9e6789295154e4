"""Near-real-time downstream utilization feed.

The batch form publishes the samples of the newest 14 minutes of the table
(the table-wide newest sample is a scalar subquery pushed into the scan).
The streaming form lives in :mod:`cablescope.streaming.feed`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cablescope.functions.expressions import group_label, iso_timestamp
from cablescope.operators.filters import latest_window
from cablescope.sinks.documents import document_id


def downstream_documents(samples: DataFrame) -> DataFrame:
    """One document per sample: stamp, hub, MAC-domain label and utilization.

    ``doc_id`` hashes hub, MAC domain and sample time, so a sample sent twice
    (a replayed micro-batch or an overlapping poll) lands on the same id.
    """
    return samples.select(
        document_id("hub_id", "cmts_id", "cable_mac", "start_time").alias("doc_id"),
        iso_timestamp("start_time").alias("@timestamp"),
        F.col("hub_id").alias("hub_id"),
        group_label("cmts_id", "cable_mac").alias("G_DSG"),
        F.col("scqam_utilization").cast("double").alias("scqam_utilization"),
    )


def downstream_feed(samples: DataFrame, minutes: int = 14) -> DataFrame:
    """Documents for the samples within ``minutes`` of the newest one."""
    return downstream_documents(latest_window(samples, minutes))
