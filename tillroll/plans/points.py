"""Loyalty points: per product, per purchase and per customer or member.

Rules (see :mod:`tillroll.functions.points`): ``rate`` points per unit of
price, ``rate * multiplier`` for the bonus product or inside the welcome
window, never stacked.  Points are DECIMAL, exact to the cent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.points import DEFAULT_BONUS_PRODUCT, bonus_product, points
from tillroll.operators.bag import expand
from tillroll.operators.joins import day_window, dimension_join, interval_join, members_bag

POINTS_TYPE = "decimal(38,2)"
KEYS = ["customer_id", "order_date", "product_id"]


def product_points(
    menu: DataFrame, rate: int = 10, multiplier: int = 2, bonus: Column | None = None
) -> DataFrame:
    """Points per unit of each menu product: ``product_id, product_name, price, points``.

    ``bonus`` defaults to ``product_id = 1``.
    """
    rule = bonus_product() if bonus is None else bonus
    return menu.select(
        "product_id", "product_name", "price", points("price", rule, rate, multiplier).cast(POINTS_TYPE).alias("points")
    )


PRODUCT_POINTS_SQL = """
SELECT product_id, product_name, price,
  CAST(CASE WHEN product_id = 1 THEN price * 20 ELSE price * 10 END AS DECIMAL(38,2)) AS points
FROM menu
"""


def loyalty_points(
    purchases: DataFrame, menu: DataFrame, rate: int = 10, multiplier: int = 2, bonus: Column | None = None
) -> DataFrame:
    """Points of every customer (member or not) on all purchases: ``customer_id, total_points``.

    The per-product points are computed on the catalogue first, then
    broadcast to the purchases.
    """
    per_product = product_points(menu, rate, multiplier, bonus).select("product_id", "points")
    joined = dimension_join(purchases.select("customer_id", "product_id"), per_product, "product_id")
    return joined.groupBy("customer_id").agg(F.sum("points").cast(POINTS_TYPE).alias("total_points"))


LOYALTY_POINTS_SQL = """
SELECT p.customer_id, CAST(SUM(CASE WHEN m.product_id = 1 THEN m.price * 20 ELSE m.price * 10 END) AS DECIMAL(38,2)) AS total_points
FROM purchases p JOIN menu m ON p.product_id = m.product_id
GROUP BY p.customer_id
"""


def purchase_promo_points(purchases: DataFrame, menu: DataFrame, rate: int = 10, multiplier: int = 2) -> DataFrame:
    """Every purchase on the menu valued at the doubled rate, whoever bought it and whenever."""
    joined = dimension_join(purchases.select(*KEYS), menu.select("product_id", "product_name", "price"), "product_id")
    return joined.select(
        *KEYS, "product_name", "price", points("price", F.lit(True), rate, multiplier).cast(POINTS_TYPE).alias("points")
    )


PURCHASE_PROMO_POINTS_SQL = """
SELECT p.customer_id, p.order_date, p.product_id, m.product_name, m.price,
  CAST(m.price * 20 AS DECIMAL(38,2)) AS points
FROM purchases p JOIN menu m ON p.product_id = m.product_id
"""


def welcome_window_points(
    purchases: DataFrame,
    members: DataFrame,
    menu: DataFrame,
    last_day: int = 7,
    rate: int = 10,
    multiplier: int = 2,
) -> DataFrame:
    """Doubled points per member on purchases from the join day through ``last_day`` days later.

    Purchases outside the window earn nothing here: ``customer_id, points``.
    """
    window = interval_join(
        purchases.select(*KEYS), members.select("customer_id", "join_date"), "customer_id", "order_date", "join_date", 0, last_day
    )
    priced = dimension_join(window, menu.select("product_id", "price"), "product_id")
    earned = points("price", F.lit(True), rate, multiplier) * F.col("units")
    return priced.groupBy("customer_id").agg(F.sum(earned).cast(POINTS_TYPE).alias("points"))


WELCOME_WINDOW_POINTS_SQL = """
SELECT p.customer_id, CAST(SUM(m.price * 20) AS DECIMAL(38,2)) AS points
FROM purchases p JOIN members b ON p.customer_id = b.customer_id JOIN menu m ON p.product_id = m.product_id
WHERE p.order_date BETWEEN b.join_date AND b.join_date + INTERVAL 7 DAY
GROUP BY p.customer_id
"""

WELCOME_WINDOW_POINTS_SEVEN_DAYS_SQL = """
SELECT p.customer_id, CAST(SUM(m.price * 20) AS DECIMAL(38,2)) AS points
FROM purchases p JOIN members b ON p.customer_id = b.customer_id JOIN menu m ON p.product_id = m.product_id
WHERE p.order_date BETWEEN b.join_date AND b.join_date + INTERVAL 6 DAY
GROUP BY p.customer_id
"""


def _ledger_bag(
    purchases: DataFrame,
    members: DataFrame,
    menu: DataFrame,
    last_day: int,
    rate: int,
    multiplier: int,
    bonus_id: int,
) -> DataFrame:
    bag = members_bag(purchases.select(*KEYS), members.select("customer_id", "join_date"))
    priced = dimension_join(bag, menu.select("product_id", "price"), "product_id")
    doubled = day_window("order_date", "join_date", 0, last_day) | bonus_product("product_id", bonus_id)
    return priced.withColumn("points", points("price", doubled, rate, multiplier).cast(POINTS_TYPE))


def member_points_ledger(
    purchases: DataFrame,
    members: DataFrame,
    menu: DataFrame,
    last_day: int = 6,
    rate: int = 10,
    multiplier: int = 2,
    bonus_id: int = DEFAULT_BONUS_PRODUCT,
) -> DataFrame:
    """Points each dated member purchase earns under the welcome-week and product bonuses.

    ``customer_id, order_date, product_id, join_date, price, points``: doubled
    when the day is within ``last_day`` days from joining or the product is the
    bonus product, never both.  A null join date earns no welcome bonus.
    """
    dated = purchases.where(F.col("order_date").isNotNull())
    bag = _ledger_bag(dated, members, menu, last_day, rate, multiplier, bonus_id)
    return expand(bag.select(*KEYS, "join_date", "price", "points", "units"))


MEMBER_POINTS_LEDGER_SQL = """
SELECT p.customer_id, p.order_date, p.product_id, b.join_date, m.price,
  CAST(CASE WHEN (p.order_date BETWEEN b.join_date AND b.join_date + INTERVAL 6 DAY) OR p.product_id = 1
       THEN m.price * 20 ELSE m.price * 10 END AS DECIMAL(38,2)) AS points
FROM purchases p JOIN members b ON p.customer_id = b.customer_id JOIN menu m ON p.product_id = m.product_id
WHERE p.order_date IS NOT NULL
"""


def points_balance_as_of(
    purchases: DataFrame,
    members: DataFrame,
    menu: DataFrame,
    cutoff: dt.date | str = "2023-01-31",
    last_day: int = 6,
    rate: int = 10,
    multiplier: int = 2,
    bonus_id: int = DEFAULT_BONUS_PRODUCT,
) -> DataFrame:
    """Each member's points on purchases up to and including ``cutoff``: ``customer_id, points``.

    The cutoff is a constant filter, so it reaches the Parquet scan.
    """
    dated = purchases.where(F.col("order_date") <= F.lit(cutoff).cast("date"))
    bag = _ledger_bag(dated, members, menu, last_day, rate, multiplier, bonus_id)
    return bag.groupBy("customer_id").agg(F.sum(F.col("points") * F.col("units")).cast(POINTS_TYPE).alias("points"))


POINTS_BALANCE_AS_OF_SQL = """
SELECT p.customer_id,
  CAST(SUM(CASE WHEN (p.order_date BETWEEN b.join_date AND b.join_date + INTERVAL 6 DAY) OR p.product_id = 1
       THEN m.price * 20 ELSE m.price * 10 END) AS DECIMAL(38,2)) AS points
FROM purchases p JOIN members b ON p.customer_id = b.customer_id JOIN menu m ON p.product_id = m.product_id
WHERE p.order_date <= DATE '2023-01-31'
GROUP BY p.customer_id
"""
