"""Customer scorecard: spend, visits, first and favourite product, points, membership.

One row per distinct ``customer_id`` in the purchase log (null ids form one
customer).  The log is aggregated twice, both times map-side first:

* by (customer, day) and then by customer, giving visits, spend, points and
  the earliest purchase (smallest product of the earliest day) in one pass;
* by (customer, product), giving the favourite product.

The per-customer results are joined on a null-safe key, then names are
looked up on the menu and the join date on members.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import dimension_join
from tillroll.plans.picks import favorite_product
from tillroll.plans.points import product_points

SCORECARD_COLUMNS = [
    "customer_id",
    "total_amount_spent",
    "total_visit",
    "first_product",
    "favorite_product",
    "total_points",
    "join_date",
]


def build_scorecard(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """The scorecard as a lazy DataFrame with :data:`SCORECARD_COLUMNS`."""
    rows = purchases.select("customer_id", "order_date", "product_id")
    per_product = product_points(menu).select("product_id", "price", "points")
    priced = dimension_join(rows, per_product, "product_id", "left")
    days = priced.groupBy("customer_id", "order_date").agg(
        F.sum("price").alias("spend"),
        F.sum("points").alias("points"),
        F.when(F.max(F.isnull("product_id")), F.lit(None)).otherwise(F.min("product_id")).alias("first_id"),
    )
    earliest = F.coalesce(F.unix_date("order_date"), F.lit(-(2**31)))
    totals = days.groupBy("customer_id").agg(
        F.sum("spend").cast("decimal(20,2)").alias("total_amount_spent"),
        F.count("order_date").alias("total_visit"),
        F.min_by("first_id", earliest).alias("first_id"),
        F.sum("points").cast("decimal(38,2)").alias("total_points"),
    )
    names = menu.select(F.col("product_id").alias("first_id"), F.col("product_name").alias("first_product"))
    totals = dimension_join(totals, names, "first_id", "left")

    favourite = favorite_product(purchases, menu).select(
        F.col("customer_id").alias("fav_customer"), F.col("product_name").alias("favorite_product")
    )
    card = totals.join(favourite, totals["customer_id"].eqNullSafe(favourite["fav_customer"]), "left")
    card = card.join(members.select("customer_id", "join_date"), "customer_id", "left")
    return card.select(*SCORECARD_COLUMNS)


def write_scorecard(scorecard: DataFrame, path: str) -> None:
    """Write the scorecard table as Parquet at ``path``, which must not exist yet."""
    scorecard.write.parquet(path)


CUSTOMER_SCORECARD_SQL = """
WITH spend AS (
  SELECT p.customer_id, CAST(SUM(m.price) AS DECIMAL(20,2)) AS total_amount_spent,
    CAST(SUM(CASE WHEN m.product_id = 1 THEN m.price * 20 ELSE m.price * 10 END) AS DECIMAL(38,2)) AS total_points
  FROM purchases p JOIN menu m ON p.product_id = m.product_id GROUP BY p.customer_id
), visits AS (
  SELECT customer_id, COUNT(DISTINCT order_date) AS total_visit FROM purchases GROUP BY customer_id
), first_rows AS (
  SELECT customer_id, product_id, ROW_NUMBER() OVER (PARTITION BY customer_id
    ORDER BY order_date ASC NULLS FIRST, product_id ASC NULLS FIRST) AS rn FROM purchases
), firsts AS (
  SELECT f.customer_id, m.product_name FROM first_rows f JOIN menu m ON f.product_id = m.product_id WHERE f.rn = 1
), counts AS (
  SELECT customer_id, product_id, COUNT(product_id) AS sales_count, MIN(order_date) AS first_date
  FROM purchases GROUP BY customer_id, product_id
), fav_rows AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id
    ORDER BY sales_count DESC, first_date ASC NULLS FIRST, product_id ASC NULLS FIRST) AS rn FROM counts
), favs AS (
  SELECT f.customer_id, m.product_name FROM fav_rows f JOIN menu m ON f.product_id = m.product_id WHERE f.rn = 1
)
SELECT v.customer_id, s.total_amount_spent, v.total_visit, fi.product_name AS first_product,
  fa.product_name AS favorite_product, s.total_points, b.join_date
FROM visits v
LEFT JOIN spend s ON v.customer_id IS NOT DISTINCT FROM s.customer_id
LEFT JOIN firsts fi ON v.customer_id IS NOT DISTINCT FROM fi.customer_id
LEFT JOIN favs fa ON v.customer_id IS NOT DISTINCT FROM fa.customer_id
LEFT JOIN members b ON v.customer_id = b.customer_id
"""
