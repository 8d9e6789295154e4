"""Delivery of documents to a search service that may be busy and may refuse some.

Every document is accounted for. A service is a function that takes a request,
a list of (id, json) pairs, and returns the reasons of those it refuses by id;
it stores all others, each in place of an older one with the same id. It raises
``Busy`` if it took nothing of the request and wants it again later.
"""

from __future__ import annotations

import itertools
import time
from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cablescope.session import stored

Request = list[tuple[str, str]]
Service = Callable[[Request], Mapping[str, str]]


class Busy(Exception):
    """The service took nothing of a request; send it again later."""


def send(service: Service, request: Request, attempts: int, pause: float) -> Mapping[str, str]:
    """The reasons of the refused documents; waits twice as long after each busy answer."""
    for attempt in range(attempts):
        try:
            return service(request)
        except Busy:
            if attempt < attempts - 1:
                time.sleep(pause * 2 ** attempt)
    raise RuntimeError(f"the search service stayed busy for {attempts} attempts at a request of {len(request)} documents")


def deliver(documents: DataFrame, service: Service, batch_size: int = 500, attempts: int = 6, pause: float = 0.5) -> DataFrame:
    """Send ``_id, document`` rows and return all other columns with the ``reason`` of a refusal, NULL if stored.

    Partitions send on their own, so the service must take requests side by
    side. No rows, no request. A request that stays busy fails the job. A task
    that runs again sends the same ids again, which replaces what it stored
    before. The outcome is written before it is returned: reading it sends nothing.
    """
    rest = [f for f in documents.schema.fields if f.name not in ("_id", "document")]

    def requests(batches: Iterable[pa.RecordBatch]) -> Iterator[list[tuple[int, pa.RecordBatch, str, str]]]:
        rows = ((k, batch, *pair) for batch in batches
                for k, pair in enumerate(zip(batch.column("_id").to_pylist(), batch.column("document").to_pylist())))
        while request := list(itertools.islice(rows, batch_size)):
            yield request

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for request in requests(batches):
            refused = send(service, [(id_, document) for _, _, id_, document in request], attempts, pause)
            for _, part in itertools.groupby(request, key=lambda row: id(row[1])):
                part = list(part)
                rows = part[0][1].slice(part[0][0], len(part)).select([f.name for f in rest])
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array([refused.get(row[2]) for row in part], pa.string())],
                                                 names=[*rows.schema.names, "reason"])

    return stored(documents.mapInArrow(run, T.StructType([*rest, T.StructField("reason", T.StringType())])), "delivery")
