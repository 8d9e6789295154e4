"""Join helpers with explicit NULL-key semantics.

Some reports match a NULL key to a NULL key (the behaviour of a data-frame
merge); plain SQL joins do not. These helpers express the first kind with
``<=>``, which Spark still plans as an equi-join (hash or sort-merge), never
as a nested loop.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame


def _condition(left: DataFrame, right: DataFrame, keys: Sequence[str], null_safe: bool) -> Column:
    parts = [
        left[k].eqNullSafe(right[f"__r_{k}"]) if null_safe else left[k] == right[f"__r_{k}"]
        for k in keys
    ]
    return reduce(lambda a, b: a & b, parts)


def _renamed(right: DataFrame, keys: Sequence[str]) -> DataFrame:
    return right.select(
        *[right[k].alias(f"__r_{k}") for k in keys],
        *[right[c] for c in right.columns if c not in keys],
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys`` with NULL matching NULL; keeps the left key columns."""
    r = _renamed(right, keys)
    out = left.join(r, _condition(left, r, keys, True), how)
    return out.drop(*[f"__r_{k}" for k in keys])


def semi_join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    r = _renamed(right.select(*keys), keys)
    return left.join(r, _condition(left, r, keys, True), "left_semi")


def anti_join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    r = _renamed(right.select(*keys), keys)
    return left.join(r, _condition(left, r, keys, True), "left_anti")
