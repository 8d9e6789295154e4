"""Near-duplicate vectors by collision counting on one-dimensional projections.

Every vector is projected on many fixed random directions. It enters the sorted
list of a direction only where that projection is among its ``LISTS`` largest,
since only there a projection tells vectors apart. Within a list a window
centred on each vector holds the vectors it collides with. Pairs that collide
in enough lists are verified by their cosine. How many are enough is calibrated
on random pairs that lie exactly at the threshold: directions are drawn alike
for all orientations, so the recall measured there holds for any data.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cablescope.functions.components import connected_components
from cablescope.llm.text import forest, matrix, usable
from cablescope.session import stored

DIRECTIONS, LISTS = 512, 8
#: Half width of the window in standard deviations of a linked pair's difference.
WINDOW = 4.0
#: Longest part of a list that one task compares with another.
BLOCK = 1500
RECALL = 0.9995


@lru_cache(maxsize=8)
def directions(width: int) -> np.ndarray:
    """Gaussian directions as columns, the same in every process."""
    return np.random.default_rng(width).normal(size=(width, DIRECTIONS))


def lists_of(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The directions of the largest projections of each unit vector, and those projections."""
    values = unit @ directions(unit.shape[1])
    best = np.argpartition(-values, LISTS - 1, axis=1)[:, :LISTS]
    return best.astype(np.int32), np.take_along_axis(values, best, 1)


def collisions(best_a, at_a, best_b, at_b, window: float) -> np.ndarray:
    """For each pair, which lists of the first hold the second within the window (pairs x lists)."""
    same = (best_a[:, :, None] == best_b[:, None, :]) & (np.abs(at_a[:, :, None] - at_b[:, None, :]) <= window)
    return same.any(axis=2)


@lru_cache(maxsize=64)
def enough(width: int, threshold: float) -> int:
    """The largest collision count that pairs at the threshold reach with the wanted recall."""
    rng = np.random.default_rng(1)
    a, b = rng.normal(size=(2, 10_000, width))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    b /= np.maximum(np.linalg.norm(b, axis=1, keepdims=True), 1e-300)
    b = threshold * a + np.sqrt(1 - threshold ** 2) * b
    counts = collisions(*lists_of(a), *lists_of(b), WINDOW * np.sqrt(2 - 2 * threshold)).sum(1)
    return max(1, int(np.quantile(counts, 1 - RECALL, method="lower")))


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # squares neither vanish nor overflow
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each vector once for every list that it enters."""
    for batch in batches:
        sizes = np.diff(batch.column("vector").offsets.to_numpy())
        for width in np.unique(sizes):
            part = batch.take(pa.array(np.flatnonzero(sizes == width)))
            best, _ = lists_of(_unit(matrix(part.column("vector"))))
            rows = part.take(pa.array(np.repeat(np.arange(part.num_rows), LISTS)))
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(best.ravel())], names=[*rows.schema.names, "direction"])


def _links(threshold: float):
    """Compares two blocks of one list; gives each linked vector its links and the smallest id it reaches."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        unit = _unit(matrix(table.column("vector")))
        ids, copies, block = (table.column(c).to_numpy() for c in ("id", "copies", "block"))
        here, across = table.column("direction")[0].as_py(), table.column("a")[0] != table.column("b")[0]
        best, at = lists_of(unit)
        value = at[best == here]
        window, least = WINDOW * np.sqrt(2 - 2 * threshold), enough(unit.shape[1], threshold)
        order = np.argsort(value)
        ends = np.searchsorted(value[order], value[order] + window, side="right")
        links, found = np.zeros(len(ids), np.int64), [np.zeros((2, 0), np.int64)]
        for start in range(0, len(ids), 64):
            rows = np.arange(start, min(start + 64, len(ids)))
            n = ends[rows] - rows - 1
            i = np.repeat(rows, n)
            j = i + 1 + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            i, j = order[i], order[j]
            if across:
                i, j = i[block[i] != block[j]], j[block[i] != block[j]]
            hit = collisions(best[i], at[i], best[j], at[j], window)
            first = np.where(hit, best[i], DIRECTIONS).min(axis=1, initial=DIRECTIONS)
            good = (hit.sum(1) >= least) & (first == here)  # each pair counts in one list only
            i, j = i[good], j[good]
            good = np.einsum("ij,ij->i", unit[i], unit[j]) >= threshold
            found.append(np.array([i[good], j[good]]))
        i, j = np.concatenate(found, axis=1)
        np.add.at(links, i, copies[j])
        np.add.at(links, j, copies[i])
        linked = links > 0
        return pa.table({"id": ids[linked], "links": links[linked], "root": ids[forest(i, j, len(ids))][linked]})

    return run


def near_duplicates(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label", threshold: float = 0.98) -> DataFrame:
    """``(id, n_links, component_id, kept)`` for every row of ``rows``.

    Two vectors are linked if their labels are equal and not NULL, their
    lengths are equal and their cosine is at least ``threshold``. ``n_links``
    counts the other vectors linked directly, ``component_id`` is the smallest
    id reachable by links, ``kept`` says that it is the vector's own. Vectors
    that are NULL, zero, or hold NULL or non-finite components link with
    nothing. Ids are whole numbers; rows without an id link with nothing and
    are kept. Exact copies are compared once; a repeated row counts as a copy.
    """
    base = rows.select(rows[id_col].cast("long").alias("id"), rows[label_col].alias("label"), rows[vector_col].alias("vector"))
    able = base.where(usable("vector") & F.col("label").isNotNull() & F.col("id").isNotNull())
    classes = stored(able.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vectors")
    schema = T.StructType([*classes.schema.fields, T.StructField("direction", T.IntegerType())])
    placed = stored(classes.mapInArrow(_place, schema), "projections")
    key = ["label", "direction"]
    width = F.size("vector").alias("width")
    sizes = placed.groupBy(*key, width).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    parts = (placed.withColumn("width", width).join(sizes, [*key, "width"])
             .withColumn("block", F.expr("cast(pmod(xxhash64(id), blocks) as int)"))
             .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
             .withColumn("a", F.least("block", "other")).withColumn("b", F.greatest("block", "other")))
    found = stored(parts.groupBy(*key, "width", "a", "b")
                   .applyInArrow(_links(threshold), "id long, links long, root long"), "vector-links")
    component = connected_components(found, "id", "root").withColumnRenamed("node", "head")
    counts = found.groupBy(F.col("id").alias("head")).agg(F.sum("links").alias("links"))
    heads = classes.select("label", "vector", F.col("id").alias("head"), "copies")
    heads = heads.join(counts, "head", "left").join(component, "head", "left").select(
        "label", "vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "head").alias("component_id"))
    joined = able.join(heads, ["label", "vector"]).select("id", "n_links", "component_id")
    alone = base.where(~(usable("vector") & F.col("label").isNotNull() & F.col("id").isNotNull())).select(
        "id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return joined.unionByName(alone).select(
        F.col("id").alias(id_col), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
