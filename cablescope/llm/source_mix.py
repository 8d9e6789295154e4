"""Mixes sources to token targets by entropy balancing.

Every document gets a rate: how often the mix takes it. Among all rates that
meet the token targets, those closest to 1 in relative entropy are exponentials
of the document's size, ``exp(tilt * size)``, cut at the most repeats allowed.
The tilt of each source solves a convex dual by Newton's method. It needs only
the source's histogram of sizes, so sources are solved side by side, and rates
are then rounded to whole copies that follow the target.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cablescope.llm.text import WORD
from cablescope.session import stored

#: Documents of one source and size that are ranked in one task.
PART = 50_000


def weighted_targets(totals: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, source_size)``, one row for each source.

    Sources in code point order, NULL last, take the weights in turn and split
    ``share`` of all sizes by them. No target exceeds ``most`` times the size of
    its source; what that leaves over goes to the others by weight.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    place = (F.row_number().over(order) - 1) % len(weights)
    rows = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (place + 1).cast("int")))
    rows = rows.withColumn("most", F.col("source_size") * most)
    full = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    whole = Window.partitionBy()
    before = F.sum("most").over(full) - F.col("most")
    left = F.sum("weight").over(full.rowsBetween(0, Window.unboundedFollowing))
    # The level at which sources filled in this order use up what is shared.
    rows = rows.withColumn("level", (F.sum("source_size").over(whole) * share - before) / left)
    return rows.select("source", "source_size", F.least("most", F.col("weight") * F.max("level").over(whole)).alias("target"))


def tilt(size: np.ndarray, n: np.ndarray, target: float, most: float) -> np.ndarray:
    """Rates for documents of each size (``n`` of them) that take ``target`` in all."""
    x = size / max((size * n).sum() / max(n.sum(), 1), 1e-300)
    weight = size * n
    if target >= most * weight.sum():
        return np.where(size > 0, most, 1.0)
    if target <= 0:
        return np.where(size > 0, 0.0, 1.0)
    low, high, t = -1e6, 1e6, 0.0
    for _ in range(200):
        rate = np.exp(np.minimum(t * x, np.log(most)))
        miss = (weight * rate).sum() - target
        if abs(miss) <= 1e-9 * target:
            break
        low, high = (low, t) if miss > 0 else (t, high)
        slope = (weight * x * rate)[t * x < np.log(most)].sum()
        step = t - miss / slope if slope > 0 else np.inf
        t = step if low < step < high else (low + high) / 2
    return rate


def whole_copies(size: np.ndarray, n: np.ndarray, rate: np.ndarray, most: float) -> np.ndarray:
    """Copies to take of all documents of each size; sizes are sorted, the largest first.

    What rounding takes too much or too little of one size is made good by the next.
    """
    copies, owed = np.zeros(len(size), np.int64), 0.0
    for k in range(len(size)):
        if size[k] == 0:
            copies[k] = n[k]
            continue
        owed += n[k] * rate[k] * size[k]
        copies[k] = min(max(0, round(owed / size[k])), int(most) * n[k])
        owed -= copies[k] * size[k]
    return copies


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: int = 2) -> DataFrame:
    """``(id, size, source_size, target, copies, taken)`` for every row of ``docs``.

    ``size`` counts words; ``taken = copies * size`` are the words the mix takes,
    at most ``most`` times the size. The sum of ``taken`` over a source comes
    within about half its smallest document of ``target``. Which documents of
    equal size get the extra copy depends on a hash of their ids only, so reruns
    agree. A NULL text has size 0; texts of size 0 stay once. A NULL source is a
    source. Repeated rows count as documents of their own.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[source_col].cast("string").alias("source"),
                       F.coalesce(F.regexp_count(docs[text_col], F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    rows = stored(rows, "sizes")
    cells = rows.groupBy("source", "size").agg(F.count("*").alias("n"))
    totals = cells.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = weighted_targets(totals, weights, share, most).withColumnRenamed("source", "s")

    def solve(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("size", ascending=False)
        size, n = part["size"].to_numpy(), part["n"].to_numpy()
        rate = tilt(size.astype(float), n, float(part["target"].iloc[0]), most)
        return part.assign(all_copies=whole_copies(size, n, rate, most))

    plan = (cells.join(targets, F.col("source").eqNullSafe(F.col("s"))).drop("s").groupBy("source")
            .applyInPandas(solve, "source string, size long, n long, source_size long, target double, all_copies long"))
    plan = stored(plan, "mix-plan").select(
        F.col("source").alias("s"), F.col("size").alias("z"), "n", "source_size", "target", "all_copies")
    placed = (rows.join(plan, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z"))).drop("s", "z")
              .withColumn("part", F.expr(f"pmod(xxhash64(id), ceil(n / {PART}))")))
    cell = ["source", "size"]
    parts = placed.groupBy(*cell, "part").agg(F.count("*").alias("here"))
    before = F.sum("here").over(Window.partitionBy(*cell).orderBy("part")) - F.col("here")
    parts = parts.select(F.col("source").alias("s"), F.col("size").alias("z"), F.col("part").alias("p"), before.alias("before"))
    rank = F.row_number().over(Window.partitionBy(*cell, "part").orderBy(F.xxhash64("id"), "id")) + F.col("before")
    ranked = placed.join(parts, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z")) & (F.col("part") == F.col("p")))
    copies = F.floor(F.col("all_copies") / F.col("n")) + (rank <= F.col("all_copies") % F.col("n")).cast("long")
    return ranked.withColumn("copies", copies).select(
        F.col("id").alias(id_col), "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
