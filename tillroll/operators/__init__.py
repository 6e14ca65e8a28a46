"""Reusable DataFrame operators built from built-in Spark expressions."""

from tillroll.operators.bag import PURCHASE_KEYS, UNITS, compact, expand, unit_rows
from tillroll.operators.joins import (
    DEFAULT_BROADCAST_ROWS,
    anchor_join,
    asof_join,
    day_window,
    dimension_join,
    fits,
    interval_join,
    members_bag,
)
from tillroll.operators.ranking import earliest_per_group, most_frequent, top_n_per_group
from tillroll.operators.sequence import SortKey, number_rows

__all__ = [
    "DEFAULT_BROADCAST_ROWS",
    "PURCHASE_KEYS",
    "SortKey",
    "UNITS",
    "anchor_join",
    "asof_join",
    "day_window",
    "compact",
    "dimension_join",
    "earliest_per_group",
    "expand",
    "fits",
    "interval_join",
    "members_bag",
    "most_frequent",
    "number_rows",
    "top_n_per_group",
    "unit_rows",
]
