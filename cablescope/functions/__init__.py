"""Column expressions and join helpers shared by the operators."""

from cablescope.functions.expressions import (
    CATEGORY_RANK,
    clip,
    group_label,
    hour_start,
    iso_timestamp,
    nan_to_null,
    ntz_literal,
    truncate_to_int,
    week_start,
)
from cablescope.functions.joins import anti_join_null_safe, join_null_safe, semi_join_null_safe

__all__ = [
    "CATEGORY_RANK",
    "anti_join_null_safe",
    "clip",
    "group_label",
    "hour_start",
    "iso_timestamp",
    "join_null_safe",
    "nan_to_null",
    "ntz_literal",
    "semi_join_null_safe",
    "truncate_to_int",
    "week_start",
]
