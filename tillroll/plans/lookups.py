"""Row-level lookups: purchases with menu data, and purchases in a period."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import dimension_join


def priced_purchases(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Each purchase of a menu product with its name and price."""
    joined = dimension_join(purchases, menu.select("product_id", "product_name", "price"), "product_id")
    return joined.select("customer_id", "order_date", "product_id", "received_at", "product_name", "price")


PRICED_PURCHASES_SQL = """
SELECT p.customer_id, p.order_date, p.product_id, timezone('UTC', p.received_at) AS received_at, m.product_name, m.price
FROM purchases p JOIN menu m ON p.product_id = m.product_id
"""


def purchases_in_period(
    purchases: DataFrame, first: dt.date | str = "2023-01-01", last: dt.date | str = "2023-01-31"
) -> DataFrame:
    """Purchases dated from ``first`` to ``last``, both inclusive; the range reaches the Parquet scan."""
    day = F.col("order_date")
    return purchases.where((day >= F.lit(first).cast("date")) & (day <= F.lit(last).cast("date"))).select(
        "customer_id", "order_date", "product_id", "received_at"
    )


PURCHASES_IN_PERIOD_SQL = """
SELECT customer_id, order_date, product_id, timezone('UTC', received_at) AS received_at
FROM purchases
WHERE order_date BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'
"""
