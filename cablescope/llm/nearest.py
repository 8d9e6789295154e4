"""Approximate nearest neighbours over balanced posting lists.

Vectors are grouped in lists around centroids; a vector near the boundary of
several lists stands in each of them. A graph over the centroids, held in
memory, finds the lists near a vector. A query visits every list whose centroid
is at most a calibrated ratio farther than those around it. The number of lists
grows with the square root of the table, so the share of the table that a query
meets falls as the table grows. Long lists are split in blocks, so that no task
holds more than a block of either side.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cablescope.llm.text import matrix, usable
from cablescope.session import stored

#: Lists for each unit of the square root of the number of rows, and the fewest rows of a list on average.
LISTS, PER_LIST = 4, 20
#: Rows that fit the centroids: so many, or ``FIT`` for each centroid if that is more.
SAMPLE, FIT = 20_000, 5
#: A vector stands in up to COPIES lists whose centroids are at most BOUNDARY times as far as the nearest.
COPIES, BOUNDARY = 2, 1.1
NEIGHBOURS = 16
#: Queries measure the ratio from the centroid of this rank: the nearest one alone says little about how sparse the place is.
PIVOT = 8
#: Share of the true neighbours of ``ASKED`` rows, found among all rows, that the visited lists must hold.
RECALL, ASKED = 0.93, 100
#: Vectors and queries of one list that meet in one task, and pairs of them that are compared at once.
BLOCK, QUERY_BLOCK, PAIRS = 20_000, 2_000, 1 << 20


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances between all rows, good for ranking."""
    return np.sqrt(np.maximum((a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1), 0))


def _parts(rows: np.ndarray, columns: int) -> list[np.ndarray]:
    """``rows`` in parts that give at most ``PAIRS`` pairs with ``columns`` others."""
    step = max(1, PAIRS // max(columns, 1))
    return [rows[at:at + step] for at in range(0, len(rows), step)]


@dataclass
class Centroids:
    """Centres of the lists with a graph of neighbours, and how far queries look."""

    centres: np.ndarray
    graph: np.ndarray
    #: The median distance of a vector from its centre; the ratio is never measured from less.
    typical: float
    ratio: float = 1.0
    width: int = COPIES

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int) -> Centroids:
        rng = np.random.default_rng(0)
        k = min(lists, len(sample))
        centres = sample[rng.permutation(len(sample))[:k]].copy()
        for _ in range(6):
            gaps = (distances(part, centres) for part in _parts(sample, k))
            own, gap = (np.concatenate(x) for x in zip(*((far.argmin(1), far.min(1)) for far in gaps)))
            n = np.bincount(own, minlength=k)
            sums = np.zeros_like(centres)
            np.add.at(sums, own, sample)
            centres[n > 0] = sums[n > 0] / n[n > 0, None]
            # Balance: centres of short lists move into long ones, but not onto copies of one vector.
            usual = len(sample) / k
            long = np.flatnonzero((n[own] > 3 * usual) & (gap > 1e-6 * gap.max()))
            short = np.flatnonzero(n < usual / 4)[:int(len(long) / usual)]
            centres[short] = sample[rng.permutation(long)[:len(short)]]
        near = [np.argsort(distances(part, centres), axis=1)[:, 1:NEIGHBOURS + 1] for part in _parts(centres, k)]
        # A ring through all centres keeps the graph in one piece.
        graph = np.hstack([np.concatenate(near), (np.arange(k)[:, None] + 1) % k])
        gaps = np.concatenate([distances(part, centres).min(1) for part in _parts(sample[:2000], k)])
        return cls(centres, graph, float(np.median(gaps)))

    def near(self, points: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of about the ``width`` nearest centres of each point and their distances, nearest first.

        The search keeps the nearest centres met so far and follows the graph
        from each of them until none is left to follow.
        """
        k = len(self.centres)
        width = min(width, k)
        entry = np.unique(np.linspace(0, k - 1, max(width, int(k ** 0.5))).astype(int))
        far = distances(points, self.centres[entry])
        order = np.argsort(far, axis=1)[:, :width]
        met, far = entry[order], np.take_along_axis(far, order, 1)
        done = np.zeros(met.shape, bool)
        rows = np.arange(len(points))
        while len(rows):
            at = np.where(done[rows], np.inf, far[rows]).argmin(1)
            going = ~done[rows, at]
            rows, at = rows[going], at[going]
            done[rows, at] = True
            next_ = np.sort(self.graph[met[rows, at]], axis=1)
            gap = self.centres[next_] - points[rows, None]
            gap = np.sqrt(np.einsum("ijk,ijk->ij", gap, gap))
            gap[(next_[:, :, None] == met[rows][:, None]).any(2)] = np.inf
            gap[:, 1:][next_[:, 1:] == next_[:, :-1]] = np.inf
            numbers, gaps = np.hstack([met[rows], next_]), np.hstack([far[rows], gap])
            flags = np.hstack([done[rows], ~np.isfinite(gap)])
            order = np.argsort(gaps, axis=1, kind="stable")[:, :width]
            met[rows], far[rows], done[rows] = (np.take_along_axis(x, order, 1) for x in (numbers, gaps, flags))
        return met, far

    def lists(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lists near each vector, and which of them it stands in."""
        met, far = self.near(points, 4 * COPIES)
        return met[:, :COPIES], far[:, :COPIES] <= far[:, :1] * BOUNDARY

    def visits(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lists near each query, and which of them it visits."""
        met, far = self.near(points, self.width)
        return met, far <= np.maximum(far[:, :PIVOT][:, -1:], self.typical) * self.ratio

    def calibrate(self, asked: np.ndarray, which: np.ndarray, neighbours: np.ndarray) -> None:
        """Set the smallest ratio at which the rows ``asked`` find enough of their true ``neighbours``.

        ``which`` gives the number of the asked row that each neighbour belongs to.
        """
        if not len(neighbours):
            return
        far = distances(asked, self.centres)
        least = np.maximum(np.sort(far, axis=1)[:, :PIVOT][:, -1], self.typical)
        met, held = self.lists(neighbours)
        need = np.where(held, far[which[:, None], met], np.inf).min(1) / np.maximum(least[which], 1e-300)
        self.ratio = float(np.quantile(need, RECALL, method="higher"))
        self.width = int((far <= least[:, None] * self.ratio).sum(1).max() * 1.1) + 8


def _place(model, sizes: np.ndarray | None = None, least: int = 0):
    """Each row once for every list that it stands in or, given the lists' sizes, visits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids: Centroids = model.value
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                points = matrix(part.column("vector"))
                met, chosen = centroids.lists(points) if sizes is None else centroids.visits(points)
                row, place = np.nonzero(chosen)
                number = met[row, place]
                if sizes is not None:  # too few vectors there: take the nearest lists that hold enough
                    few = np.flatnonzero((sizes[met] * chosen).sum(1) < least)
                    keep = ~np.isin(row, few)
                    row, number = row[keep], number[keep]
                    for k in few:
                        order = distances(points[k:k + 1], centroids.centres)[0].argsort()
                        order = order[:np.searchsorted(np.cumsum(sizes[order]), least) + 1]
                        row, number = np.append(row, np.full(len(order), k)), np.append(number, order)
                first = np.zeros(len(row), bool)
                first[np.unique(row, return_index=True)[1]] = True
                part = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(number.astype(np.int32)), pa.array(first)],
                                                 names=[*part.schema.names, "list", "first"])

    return run


def closest(asks: np.ndarray, asked: np.ndarray, ids: np.ndarray, points: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """(place in ``asks``, place in ``ids``, distance) of the ``k`` nearest points of each asked row, itself left out."""
    squares, out = (points * points).sum(1), []
    for part in _parts(np.arange(len(asks)), len(ids)):
        own = asks[part, None] == ids
        near = squares - 2 * (asked[part] @ points.T)
        near[own] = np.inf
        last = min(k, len(ids)) - 1
        limit = np.partition(near, last, axis=1)[:, last, None]
        slack = 1e-9 * (squares + (asked[part] ** 2).sum(1)[:, None])
        query, place = np.nonzero((near <= limit + slack) & ~own)
        score = np.zeros(len(query))
        for at in range(0, len(query), PAIRS // 16):  # the exact measure, for the few that may be among the nearest
            few = slice(at, at + PAIRS // 16)
            gap = points[place[few]] - asked[part[query[few]]]
            score[few] = np.sqrt((gap * gap).sum(1))
        order = np.lexsort((ids[place], score, query))
        query = query[order]
        best = np.arange(len(query)) - np.searchsorted(query, query) < k
        out.append((part[query[best]], place[order][best], score[order][best]))
    return tuple(np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))


def _search(k: int):
    """The ``k`` nearest vectors of one block for each query."""

    def run(queries: pa.Table, rows: pa.Table) -> pa.Table:
        asks, ids = queries.column("id").to_numpy(), rows.column("id").to_numpy()
        found = (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
        if len(asks) and len(ids):
            found = closest(asks, matrix(queries.column("vector")), ids, matrix(rows.column("vector")), k)
        return pa.table({"query_id": asks[found[0]], "id": ids[found[1]], "score": found[2]})

    return run


def _true_neighbours(asks: np.ndarray, asked: np.ndarray, k: int):
    """The ``k`` nearest vectors of one partition for each of a few asked rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: pa.Table | None = None
        for batch in batches:
            rows = pa.table({"ask": pa.nulls(batch.num_rows, pa.int32()), "id": batch.column("id"),
                             "score": pa.nulls(batch.num_rows, pa.float64()), "vector": batch.column("vector")})
            which, place, score = closest(asks, asked, rows["id"].to_numpy(), matrix(rows["vector"]), k)
            rows = rows.take(pa.array(place)).set_column(0, "ask", pa.array(which.astype(np.int32))).set_column(2, "score", pa.array(score))
            best = (rows if best is None else pa.concat_tables([best, rows])).sort_by([("ask", "ascending"), ("score", "ascending")])
            ask = best["ask"].to_numpy()
            best = best.filter(pa.array(np.arange(len(ask)) - np.searchsorted(ask, ask) < k))
        if best is not None:
            yield from best.combine_chunks().to_batches()

    return run


def fitted(base: DataFrame, rows: int, k: int) -> Centroids:
    """Centroids for the ``id, vector`` rows of ``base``, fitted on a sample and calibrated against all rows."""
    lists = max(1, min(rows // PER_LIST, int(LISTS * rows ** 0.5)))
    share = -(-rows // max(SAMPLE, FIT * lists))
    sample = base.where(F.pmod(F.xxhash64("id"), F.lit(share)) == 0).toArrow()
    sample = sample if sample.num_rows else base.limit(1).toArrow()
    sample = sample.sort_by("id")  # reruns agree
    vectors = matrix(sample.column("vector"))
    found = Centroids.fit(vectors, lists)
    some = np.random.default_rng(1).permutation(len(vectors))[:ASKED]
    asks, asked = sample.column("id").to_numpy()[some], vectors[some]
    near = base.select("id", "vector").mapInArrow(
        _true_neighbours(asks, asked, k), T.StructType([T.StructField("ask", T.IntegerType()), base.schema["id"],
                                                        T.StructField("score", T.DoubleType()), base.schema["vector"]]))
    order = Window.partitionBy("ask").orderBy("score", "id")
    near = near.withColumn("n", F.row_number().over(order)).where(f"n <= {k}").select("ask", "vector").toArrow()  # k for each asked row
    found.calibrate(asked, near.column("ask").to_numpy(), matrix(near.column("vector")))
    return found


def nearest(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 10,
            every: int = 100) -> DataFrame:
    """``(query_id, rank, id, score)``: the ``k`` nearest rows found for each query, nearest first.

    Queries are the rows whose id is divisible by ``every``; candidates are all
    other rows. ``score`` is the Euclidean distance in double precision, ties
    go to the smaller id. If there are fewer than ``k`` candidates, all are
    returned. Vectors that are NULL, zero, or hold NULL or non-finite
    components take no part, nor do rows without an id or with another length
    than most vectors have. Ids are whole numbers; a repeated row counts once.
    """
    base = rows.select(rows[id_col].cast("long").alias("id"), rows[vector_col].alias("vector"))
    base = base.where(F.col("id").isNotNull() & usable("vector"))
    widths = base.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    schema = T.StructType([T.StructField("query_id", T.LongType()), T.StructField("rank", T.IntegerType()),
                           T.StructField(id_col, T.LongType()), T.StructField("score", T.DoubleType())])
    if widths is None:
        return rows.sparkSession.createDataFrame([], schema)
    base = base.where(F.size("vector") == widths["width"])
    centroids = fitted(base, widths["count"], k)
    model = rows.sparkSession.sparkContext.broadcast(centroids)  # grows with the square root of the rows

    placed = T.StructType([*base.schema.fields, T.StructField("list", T.IntegerType()), T.StructField("first", T.BooleanType())])
    posts = stored(base.mapInArrow(_place(model), placed), "posting-lists")
    sizes = np.zeros(len(centroids.centres), np.int64)
    for r in posts.groupBy("list").agg(F.sum(F.col("first").cast("long")).alias("n")).collect():  # one row for each centroid
        sizes[r["list"]] = r["n"]
    asks = base.where(F.pmod("id", F.lit(every)) == 0)
    asks = stored(asks.mapInArrow(_place(model, sizes, 2 * k + 1), placed), "list-visits")

    def blocks(df: DataFrame, size: int, name: str) -> DataFrame:
        return df.groupBy("list").agg(F.ceil(F.count("*") / size).cast("int").alias(name))

    shape = blocks(posts, BLOCK, "blocks").join(blocks(asks, QUERY_BLOCK, "query_blocks"), "list")

    def spread(df: DataFrame, own: str, other: str, names: tuple[str, str]) -> DataFrame:
        return (df.join(shape, "list").withColumn(names[0], F.expr(f"cast(pmod(xxhash64(id), {own}) as int)"))
                .withColumn(names[1], F.explode(F.sequence(F.lit(0), F.col(other) - 1))).select("id", "vector", "list", "a", "b"))

    key = ["list", "a", "b"]
    found = (spread(asks, "query_blocks", "blocks", ("b", "a")).groupBy(*key)
             .cogroup(spread(posts, "blocks", "query_blocks", ("a", "b")).groupBy(*key))
             .applyInArrow(_search(k), "query_id long, id long, score double"))
    order = Window.partitionBy("query_id").orderBy("score", "id")
    return (found.dropDuplicates(["query_id", "id"]).withColumn("rank", F.row_number().over(order)).where(f"rank <= {k}")
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
