"""Each customer's first, favourite and first few purchases.

Ranking happens before the menu lookup: when the winning product is missing
from the menu the customer gets no row and the runner-up is not promoted.
Ties are broken deterministically (lowest product id, earliest first day) so
results do not depend on partitioning; the ``*_all_ties`` variants keep
every tied row instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.bag import compact, expand
from tillroll.operators.joins import dimension_join
from tillroll.operators.ranking import earliest_per_group, top_n_per_group
from tillroll.plans.customers import favourite_order, product_counts_with_first_date

def oldest_first() -> list:
    """Purchase order within a customer: day, then product id, nulls first."""
    return [F.col("order_date").asc_nulls_first(), F.col("product_id").asc_nulls_first()]


def _names(picked: DataFrame, menu: DataFrame) -> DataFrame:
    named = dimension_join(picked, menu.select("product_id", "product_name"), "product_id")
    return named.select("customer_id", "product_name")


def first_purchase(purchases: DataFrame, menu: DataFrame, keep_ties: bool = False) -> DataFrame:
    """Name of each customer's earliest product: ``customer_id, product_name``.

    Purchases are ordered by day then product id, nulls first; with
    ``keep_ties`` every purchase on the earliest day is returned (a multiset);
    equal purchases are counted before the ranking and repeated after it.
    """
    rows = purchases.select("customer_id", "order_date", "product_id")
    if keep_ties:
        picked = top_n_per_group(compact(rows), ["customer_id"], oldest_first()[:1], n=1, keep_ties=True)
        named = dimension_join(picked, menu.select("product_id", "product_name"), "product_id")
        return expand(named.select("customer_id", "product_name", "units"))
    return _names(earliest_per_group(rows, "customer_id", "order_date", "product_id"), menu)


FIRST_PURCHASE_SQL = """
WITH ranked AS (
  SELECT customer_id, product_id, ROW_NUMBER() OVER (PARTITION BY customer_id
    ORDER BY order_date ASC NULLS FIRST, product_id ASC NULLS FIRST) AS rn
  FROM purchases
)
SELECT r.customer_id, m.product_name
FROM ranked r JOIN menu m ON r.product_id = m.product_id
WHERE r.rn = 1
"""

FIRST_PURCHASE_ALL_TIES_SQL = """
WITH ranked AS (
  SELECT customer_id, product_id, RANK() OVER (PARTITION BY customer_id ORDER BY order_date ASC NULLS FIRST) AS rk
  FROM purchases
)
SELECT r.customer_id, m.product_name
FROM ranked r JOIN menu m ON r.product_id = m.product_id
WHERE r.rk = 1
"""


def favorite_product(purchases: DataFrame, menu: DataFrame, keep_ties: bool = False) -> DataFrame:
    """Name of the product each customer bought most: ``customer_id, product_name``.

    Ties go to the product first bought earliest, then the lowest id.  With
    ``keep_ties`` every product tied on the count is returned, one row per
    product.
    """
    counts = product_counts_with_first_date(purchases)
    order = favourite_order()[:1] if keep_ties else favourite_order()
    picked = top_n_per_group(counts, ["customer_id"], order, n=1, keep_ties=keep_ties)
    return _names(picked, menu)


FAVORITE_PRODUCT_SQL = """
WITH counts AS (
  SELECT customer_id, product_id, COUNT(product_id) AS sales_count, MIN(order_date) AS first_date
  FROM purchases GROUP BY customer_id, product_id
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id
    ORDER BY sales_count DESC, first_date ASC NULLS FIRST, product_id ASC NULLS FIRST) AS rn
  FROM counts
)
SELECT r.customer_id, m.product_name
FROM ranked r JOIN menu m ON r.product_id = m.product_id
WHERE r.rn = 1
"""

FAVORITE_PRODUCT_ALL_TIES_SQL = """
WITH counts AS (
  SELECT customer_id, product_id, COUNT(product_id) AS sales_count
  FROM purchases GROUP BY customer_id, product_id
), ranked AS (
  SELECT *, RANK() OVER (PARTITION BY customer_id ORDER BY sales_count DESC) AS rk
  FROM counts
)
SELECT r.customer_id, m.product_name
FROM ranked r JOIN menu m ON r.product_id = m.product_id
WHERE r.rk = 1
"""


def first_purchases(purchases: DataFrame, n: int = 3) -> DataFrame:
    """Each customer's first ``n`` purchases: ``customer_id, order_date, product_id, order_rank``.

    A partial group limit runs before the shuffle, so each task sends at most
    ``n`` rows per customer.
    """
    rows = purchases.select("customer_id", "order_date", "product_id")
    return top_n_per_group(rows, ["customer_id"], oldest_first(), n=n, rank_col="order_rank")


FIRST_THREE_PURCHASES_SQL = """
SELECT * FROM (
  SELECT customer_id, order_date, product_id,
    CAST(ROW_NUMBER() OVER (PARTITION BY customer_id
      ORDER BY order_date ASC NULLS FIRST, product_id ASC NULLS FIRST) AS INTEGER) AS order_rank
  FROM purchases
) WHERE order_rank <= 3
"""
