"""Shared helpers on texts and vectors held in Arrow columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def as_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; NULL counts as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def small(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The batches in parts of few rows, so that only few texts are held as Python objects at once."""
    return (batch.slice(at, rows) for batch in batches for at in range(0, batch.num_rows, rows))


def usable(column: str) -> Column:
    """Whether a vector has a direction: not NULL, not zero, only finite components."""
    v = F.col(column)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Usable vectors of one length as the rows of a float64 matrix."""
    flat = (column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column).flatten()
    return np.asarray(flat.to_numpy(zero_copy_only=False), dtype=np.float64).reshape(len(column), -1)


def forest(i: np.ndarray, j: np.ndarray, n: int) -> np.ndarray:
    """The smallest position reachable from each of ``n`` positions by links ``i``-``j``."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        np.minimum.at(new, root[i], low)
        np.minimum.at(new, root[j], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new
