"""Product-level counts, revenue, best sellers and data-quality checks.

Counts are taken over ``product_id`` as stored, so products missing from the
menu count like any other; only the revenue and name lookups join the menu.
Where a result is per product, the purchases are aggregated first and the
menu is joined to the (catalogue-sized) aggregate, not to every purchase.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import dimension_join
from tillroll.operators.ranking import most_frequent


def product_purchase_counts(purchases: DataFrame) -> DataFrame:
    """Purchases per product id, on the menu or not: ``product_id, purchase_count`` (null id: 0)."""
    return purchases.groupBy("product_id").agg(F.count("product_id").alias("purchase_count"))


PRODUCT_PURCHASE_COUNTS_SQL = """
SELECT product_id, COUNT(product_id) AS purchase_count FROM purchases GROUP BY product_id
"""


def product_days_sold(purchases: DataFrame) -> DataFrame:
    """Exact number of distinct purchase days per product id: ``product_id, days_sold``."""
    return purchases.groupBy("product_id").agg(F.count_distinct("order_date").alias("days_sold"))


PRODUCT_DAYS_SOLD_SQL = """
SELECT product_id, COUNT(DISTINCT order_date) AS days_sold FROM purchases GROUP BY product_id
"""


def approx_product_days_sold(purchases: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct purchase days per product id (HyperLogLog++): ``product_id, approx_days_sold``.

    Each product keeps a fixed-size sketch, so the aggregate never holds the
    set of days; ``relative_error`` is the sketch's target standard error.
    """
    return (
        purchases.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.approx_count_distinct("order_date", relative_error).cast("double").alias("approx_days_sold"))
    )


def product_revenue(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Revenue of each menu product over all its purchases: ``product_id, revenue``."""
    counts = purchases.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    priced = counts.join(menu.select("product_id", "price"), "product_id")
    return priced.select("product_id", (F.col("price") * F.col("n")).cast("decimal(20,2)").alias("revenue"))


PRODUCT_REVENUE_SQL = """
SELECT p.product_id, CAST(SUM(m.price) AS DECIMAL(20,2)) AS revenue
FROM purchases p JOIN menu m ON p.product_id = m.product_id
GROUP BY p.product_id
"""


def daily_product_sales(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Units and revenue per day and product id: ``order_date, product_id, units, revenue``.

    Late rows count on their purchase day.  Revenue is null for products
    missing from the menu or without a price.
    """
    units = (
        purchases.where(F.col("order_date").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("order_date", "product_id")
        .agg(F.count(F.lit(1)).alias("units"))
    )
    return revenue_of_units(units, menu)


def revenue_of_units(units: DataFrame, menu: DataFrame) -> DataFrame:
    """Add ``revenue`` = ``units`` x menu price to per-(day, product) unit counts."""
    priced = dimension_join(units, menu.select("product_id", "price"), "product_id", "left")
    return priced.select(
        "order_date",
        "product_id",
        "units",
        (F.col("units") * F.col("price")).cast("decimal(20,2)").alias("revenue"),
    )


DAILY_PRODUCT_SALES_SQL = """
SELECT p.order_date, p.product_id, COUNT(*) AS units, CAST(SUM(m.price) AS DECIMAL(20,2)) AS revenue
FROM purchases p LEFT JOIN menu m ON p.product_id = m.product_id
WHERE p.order_date IS NOT NULL AND p.product_id IS NOT NULL
GROUP BY p.order_date, p.product_id
"""


def unknown_product_purchases(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Product ids bought but missing from the menu: ``product_id, purchase_count, first_date, last_date``."""
    known = menu.select("product_id")
    unknown = dimension_join(purchases.where(F.col("product_id").isNotNull()), known, "product_id", "left_anti")
    return unknown.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("purchase_count"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )


UNKNOWN_PRODUCT_PURCHASES_SQL = """
SELECT p.product_id, COUNT(*) AS purchase_count, MIN(p.order_date) AS first_date, MAX(p.order_date) AS last_date
FROM purchases p
WHERE p.product_id IS NOT NULL AND p.product_id NOT IN (SELECT product_id FROM menu)
GROUP BY p.product_id
"""


def top_products(purchases: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most purchased product ids, ties to the lowest id: ``product_id, purchase_count``."""
    return most_frequent(purchases, "product_id", k)


TOP_PRODUCTS_SQL = """
SELECT product_id, COUNT(*) AS purchase_count
FROM purchases WHERE product_id IS NOT NULL
GROUP BY product_id
ORDER BY purchase_count DESC, product_id ASC
LIMIT 10
"""


def approx_top_products(purchases: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most purchased product ids with their counts: ``product_id, est_count``.

    The number of distinct products is bounded by the catalogue, so the
    two-phase grouped count is as cheap as a frequency sketch here (each task
    ships one partial count per product) and its counts carry no error.
    """
    return most_frequent(purchases, "product_id", k, count_col="est_count")


def best_seller(purchases: DataFrame) -> DataFrame:
    """The single most purchased product id, ties to the lowest id: ``product_id, purchase_count``."""
    return most_frequent(purchases, "product_id", 1)


def best_seller_total(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """The best seller's ``product_id, product_name, purchase_count``; empty if it is not on the menu."""
    return best_seller(purchases).join(menu.select("product_id", "product_name"), "product_id").select(
        "product_id", "product_name", "purchase_count"
    )


BEST_SELLER_TOTAL_SQL = """
WITH best AS (
  SELECT product_id, COUNT(*) AS purchase_count FROM purchases WHERE product_id IS NOT NULL
  GROUP BY product_id ORDER BY purchase_count DESC, product_id ASC LIMIT 1
)
SELECT b.product_id, m.product_name, b.purchase_count FROM best b JOIN menu m ON b.product_id = m.product_id
"""


def best_seller_by_customer(purchases: DataFrame) -> DataFrame:
    """How often each customer bought the overall best seller: ``customer_id, product_id, purchase_count``.

    The best seller is a one-row result, so it is broadcast to the scan of
    purchases and only its rows are grouped.
    """
    best = F.broadcast(best_seller(purchases).select("product_id"))
    return (
        purchases.select("customer_id", "product_id")
        .join(best, "product_id")
        .groupBy("customer_id", "product_id")
        .agg(F.count(F.lit(1)).alias("purchase_count"))
    )


BEST_SELLER_BY_CUSTOMER_SQL = """
WITH best AS (
  SELECT product_id FROM purchases WHERE product_id IS NOT NULL
  GROUP BY product_id ORDER BY COUNT(*) DESC, product_id ASC LIMIT 1
)
SELECT p.customer_id, p.product_id, COUNT(*) AS purchase_count
FROM purchases p JOIN best b ON p.product_id = b.product_id
GROUP BY p.customer_id, p.product_id
"""
