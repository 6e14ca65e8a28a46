"""Per-customer spend, visits, item counts and product counts.

``customer_id`` is grouped exactly as stored (case, padding and Unicode
count) and null ids form one customer.  Menu joins are inner joins: a
purchase of a product missing from the menu adds nothing to spend.
Aggregations are two-phase (partial before the shuffle), so a heavy account
costs one partial row per task on the wire.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.points import points
from tillroll.operators.bag import tasks_for
from tillroll.operators.joins import dimension_join


def _priced(purchases: DataFrame, menu: DataFrame, *cols: str) -> DataFrame:
    return dimension_join(purchases.select("product_id", *cols), menu.select("product_id", "price"), "product_id")


def customer_spend(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Total each customer spent on menu products: ``customer_id, total_amount_spent``."""
    return _priced(purchases, menu, "customer_id").groupBy("customer_id").agg(
        F.sum("price").cast("decimal(20,2)").alias("total_amount_spent")
    )


CUSTOMER_SPEND_SQL = """
SELECT p.customer_id, CAST(SUM(m.price) AS DECIMAL(20,2)) AS total_amount_spent
FROM purchases p JOIN menu m ON p.product_id = m.product_id
GROUP BY p.customer_id
"""


def customer_visit_days(purchases: DataFrame) -> DataFrame:
    """Distinct purchase days per customer, unknown products included: ``customer_id, total_visit``."""
    return purchases.groupBy("customer_id").agg(F.count_distinct("order_date").alias("total_visit"))


CUSTOMER_VISIT_DAYS_SQL = """
SELECT customer_id, COUNT(DISTINCT order_date) AS total_visit
FROM purchases
GROUP BY customer_id
"""


def customer_items_and_spend(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Items bought and amount spent on menu products: ``customer_id, item_count, amount``."""
    return _priced(purchases, menu, "customer_id").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.sum("price").cast("decimal(20,2)").alias("amount"),
    )


CUSTOMER_ITEMS_AND_SPEND_SQL = """
SELECT p.customer_id, COUNT(*) AS item_count, CAST(SUM(m.price) AS DECIMAL(20,2)) AS amount
FROM purchases p JOIN menu m ON p.product_id = m.product_id
GROUP BY p.customer_id
"""


def customer_double_points(purchases: DataFrame, menu: DataFrame, rate: int = 10, multiplier: int = 2) -> DataFrame:
    """Points at ``rate * multiplier`` per unit of price on every purchase: ``customer_id, points``."""
    return _priced(purchases, menu, "customer_id").groupBy("customer_id").agg(
        F.sum(points("price", F.lit(True), rate, multiplier)).cast("decimal(38,2)").alias("points")
    )


CUSTOMER_DOUBLE_POINTS_SQL = """
SELECT p.customer_id, CAST(SUM(m.price * 20) AS DECIMAL(38,2)) AS points
FROM purchases p JOIN menu m ON p.product_id = m.product_id
GROUP BY p.customer_id
"""


def customer_visits(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """One row per customer and purchase day: ``customer_id, order_date, items, spend``.

    ``items`` counts every purchase that day (unknown and null products
    included); ``spend`` sums the menu prices of those on the menu.
    """
    dated = purchases.where(F.col("order_date").isNotNull()).select("customer_id", "order_date", "product_id")
    priced = dimension_join(dated, menu.select("product_id", "price"), "product_id", "left")
    return priced.groupBy("customer_id", "order_date").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("price").cast("decimal(20,2)").alias("spend"),
    )


CUSTOMER_VISITS_SQL = """
SELECT p.customer_id, p.order_date, COUNT(*) AS items, CAST(SUM(m.price) AS DECIMAL(20,2)) AS spend
FROM purchases p LEFT JOIN menu m ON p.product_id = m.product_id
WHERE p.order_date IS NOT NULL
GROUP BY p.customer_id, p.order_date
"""


def customer_product_counts(purchases: DataFrame) -> DataFrame:
    """Purchases per customer and product id: ``customer_id, product_id, sales_count``.

    The null product forms one group whose count is 0.
    """
    return purchases.groupBy("customer_id", "product_id").agg(F.count("product_id").alias("sales_count"))


CUSTOMER_PRODUCT_COUNTS_SQL = """
SELECT customer_id, product_id, COUNT(product_id) AS sales_count
FROM purchases
GROUP BY customer_id, product_id
"""


def product_counts_with_first_date(purchases: DataFrame) -> DataFrame:
    """Per customer and product: ``sales_count`` and ``first_date`` (earliest purchase day).

    There are nearly as many such groups as purchases.  Those of a large table
    are spread over tasks by its size, first to count them and then by
    customer to rank them, so no task holds more of them as the table grows.
    """
    keys, tasks = ["customer_id", "product_id"], tasks_for(purchases)
    rows = purchases.select(*keys, "order_date")
    counts = (rows.repartition(tasks, *keys) if tasks else rows).groupBy(*keys).agg(
        F.count("product_id").alias("sales_count"),
        F.min("order_date").alias("first_date"),
    )
    return counts.repartition(tasks, "customer_id") if tasks else counts


# The order in which a customer's products are ranked: most bought first,
# then the product bought earliest, then the lowest id.
def favourite_order() -> list:
    return [
        F.col("sales_count").desc(),
        F.col("first_date").asc_nulls_first(),
        F.col("product_id").asc_nulls_first(),
    ]


def customer_product_rank(purchases: DataFrame) -> DataFrame:
    """Each customer's products numbered by purchase count: adds ``first_date, sales_rank``.

    The window runs over (customer, product) groups, so a customer's
    partition holds at most one row per product it bought.
    """
    counts = product_counts_with_first_date(purchases)
    w = Window.partitionBy("customer_id").orderBy(*favourite_order())
    return counts.withColumn("sales_rank", F.row_number().over(w)).select(
        "customer_id", "product_id", "sales_count", "first_date", "sales_rank"
    )


CUSTOMER_PRODUCT_RANK_SQL = """
WITH counts AS (
  SELECT customer_id, product_id, COUNT(product_id) AS sales_count, MIN(order_date) AS first_date
  FROM purchases GROUP BY customer_id, product_id
)
SELECT customer_id, product_id, sales_count, first_date,
  CAST(ROW_NUMBER() OVER (PARTITION BY customer_id
    ORDER BY sales_count DESC, first_date ASC NULLS FIRST, product_id ASC NULLS FIRST) AS INTEGER) AS sales_rank
FROM counts
"""
