"""JSON documents for a search index, with stable ids.

Each row becomes one JSON object (NULL fields kept). Documents are either
written as NDJSON files, partitioned by a period column and replaced per
period on rerun, or handed to a caller-supplied ``sender`` in batches from
each partition on the executors. A failed send raises and fails the job; an
empty input sends nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def document_id(*parts: str | Column) -> Column:
    """SHA-256 of the JSON array of the parts: equal parts, equal id."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    return F.sha2(F.to_json(F.array(*[c.cast("string") for c in cols])), 256)


def to_documents(df: DataFrame, id_col: str = "doc_id", keep: Sequence[str] = ()) -> DataFrame:
    """(id, json[, keep...]) per row; the JSON holds every other column, NULLs included."""
    body = [c for c in df.columns if c != id_col and c not in keep]
    doc = F.to_json(F.struct(*[F.col(f"`{c}`") for c in body]), {"ignoreNullFields": "false"})
    return df.select(F.col(id_col).alias("_id"), doc.alias("document"), *keep)


def _send_partition(rows: Iterable, sender: Callable[[list[tuple[str, str]]], None], batch_size: int) -> None:
    batch: list[tuple[str, str]] = []
    for r in rows:
        batch.append((r["_id"], r["document"]))
        if len(batch) >= batch_size:
            sender(batch)
            batch = []
    if batch:
        sender(batch)


def write_documents(
    df: DataFrame,
    target: str | None = None,
    id_col: str = "doc_id",
    partition_col: str | None = None,
    sender: Callable[[list[tuple[str, str]]], None] | None = None,
    batch_size: int = 500,
    periods: Sequence[str] = (),
) -> None:
    """Publish ``df`` as documents.

    With ``target``: NDJSON lines ``{"_id": ..., "document": {...}}`` under
    ``target``; with ``partition_col`` each period is its own folder and a
    rerun replaces only the periods it writes; without it the target must
    not exist yet. ``periods`` names the periods that ``df`` is complete for:
    each is replaced even if ``df`` has no rows for it. With ``sender``: batches of
    (id, json) pairs from every partition; ``sender`` must raise on failure.
    """
    keep = [partition_col] if partition_col else []
    docs = to_documents(df, id_col, keep)
    if sender is not None:
        docs.foreachPartition(lambda rows: _send_partition(rows, sender, batch_size))
        return
    if target is None:
        raise ValueError("give a target folder or a sender")
    line = F.format_string('{"_id":"%s","document":%s}', F.col("_id"), F.col("document"))
    out = docs.select(line.alias("value"), *keep)
    for period in periods:
        (out.where(F.col(partition_col).cast("string") == period).drop(partition_col)
         .write.mode("overwrite").text(f"{target}/{partition_col}={period}"))
    if periods:
        return
    if partition_col:
        # Replaces only the periods present in ``df``; other periods stay untouched.
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(partition_col).text(target))
    else:
        out.write.mode("errorifexists").text(target)
