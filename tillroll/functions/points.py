"""Loyalty points rules as Spark Columns.

A purchase earns ``rate`` points per unit of price, and ``rate * multiplier``
when a bonus applies (a promoted product, or the welcome window after
enrolment).  Bonuses never stack: a purchase is either doubled or not.
The rules are plain Column expressions, so they are evaluated inside
whole-stage generated code next to the scan and join.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_RATE = 10
DEFAULT_MULTIPLIER = 2
DEFAULT_BONUS_PRODUCT = 1


def bonus_product(product_id: Column | str = "product_id", bonus_id: int = DEFAULT_BONUS_PRODUCT) -> Column:
    """True for the promoted product (product 1 by default)."""
    col = F.col(product_id) if isinstance(product_id, str) else product_id
    return col == F.lit(bonus_id)


def unit_points(bonus: Column | None, rate: int = DEFAULT_RATE, multiplier: int = DEFAULT_MULTIPLIER) -> Column:
    """Points per unit of price: ``rate * multiplier`` where ``bonus`` holds, else ``rate``.

    A null ``bonus`` counts as false, so missing dates never earn a bonus.
    ``bonus=None`` means no bonus at all.
    """
    if bonus is None:
        return F.lit(rate)
    return F.when(F.coalesce(bonus, F.lit(False)), F.lit(rate * multiplier)).otherwise(F.lit(rate))


def points(
    price: Column | str = "price",
    bonus: Column | None = None,
    rate: int = DEFAULT_RATE,
    multiplier: int = DEFAULT_MULTIPLIER,
) -> Column:
    """Points earned by one unit bought at ``price``; null when the price is null."""
    col = F.col(price) if isinstance(price, str) else price
    return col * unit_points(bonus, rate, multiplier)
