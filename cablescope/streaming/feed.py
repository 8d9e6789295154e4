"""Streaming downstream utilization feed.

New samples are published once per (hub, CMTS, MAC domain, sample time), however
late they come. Spark's state store remembers the keys published, so a batch
costs the same however many came before it. Documents carry ids hashed from the
key, and a replayed batch overwrites its own output. Use the RocksDB state store
for a feed that runs for long: it keeps the keys on disk and saves only changes.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from cablescope.plans.feed import downstream_documents
from cablescope.schemas import DOWNSTREAM_GROUP
from cablescope.sinks.documents import write_documents
from cablescope.streaming.source import table_stream


def run_downstream_feed(
    spark: SparkSession, tables_dir: str, out_dir: str,
    sender=None, max_files_per_trigger: int | None = None, every: str | None = None,
):
    """Publish new samples.

    Without ``every``: everything available now, then stop (``availableNow``).
    With ``every`` (for example ``"15 minutes"``): keep running on that
    processing-time trigger and return the running query.
    """
    stream = table_stream(spark, tables_dir, "down_sg_util_facts", max_files_per_trigger)
    stream = stream.dropDuplicates([*DOWNSTREAM_GROUP, "start_time"])

    def publish(batch, batch_id):
        docs = downstream_documents(batch)
        if sender is not None:
            write_documents(docs, sender=sender)
        else:
            # One partition per micro-batch: a replayed batch replaces only its own folder.
            write_documents(docs.withColumn("batch", F.lit(int(batch_id))),
                            target=f"{out_dir}/documents", partition_col="batch", periods=[str(batch_id)])

    writer = stream.writeStream.option("checkpointLocation", f"{out_dir}/checkpoint").foreachBatch(publish)
    if every:
        return writer.trigger(processingTime=every).start()
    writer.trigger(availableNow=True).start().awaitTermination()
    return None
