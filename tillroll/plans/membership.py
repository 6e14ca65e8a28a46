"""Members' purchases around their enrolment date.

All of these start from the members' purchases as a weighted bag with
``join_date`` attached (:func:`~tillroll.operators.joins.members_bag`, or the
interval and as-of joins built on the same anchor join), so a heavy member
never lands whole in one task.  Date tests follow SQL: a null purchase
day or join date passes none of them.  The join day is neither before nor
after joining; the welcome window includes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.bag import expand
from tillroll.operators.joins import asof_join, dimension_join, interval_join, members_bag

KEYS = ["customer_id", "order_date", "product_id"]


def _member_rows(purchases: DataFrame, members: DataFrame) -> DataFrame:
    return members_bag(purchases.select(*KEYS), members.select("customer_id", "join_date"))


def _member_window(
    purchases: DataFrame, members: DataFrame, first_day: int | None, last_day: int | None
) -> DataFrame:
    """Members' purchases within the day offsets from joining, as a weighted bag."""
    return interval_join(
        purchases.select(*KEYS),
        members.select("customer_id", "join_date"),
        "customer_id",
        "order_date",
        "join_date",
        first_day,
        last_day,
    )


def _nearest(purchases: DataFrame, members: DataFrame, direction: str, inclusive: bool, keep_ties: bool) -> DataFrame:
    return asof_join(
        purchases.select(*KEYS),
        members.select("customer_id", "join_date"),
        "customer_id",
        "order_date",
        "join_date",
        direction,
        inclusive=inclusive,
        tie_break=[F.col("product_id").asc_nulls_first()],
        keep_ties=keep_ties,
    )


def _with_menu(bag: DataFrame, menu: DataFrame, *cols: str) -> DataFrame:
    return dimension_join(bag, menu.select("product_id", *cols), "product_id")


def purchases_before_joining(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """Members' purchases strictly before their join date: ``customer_id, order_date, product_id``."""
    bag = _member_window(purchases, members, None, -1)
    return expand(bag.select(*KEYS, "units"))


PURCHASES_BEFORE_JOINING_SQL = """
SELECT p.customer_id, p.order_date, p.product_id
FROM purchases p JOIN members b ON p.customer_id = b.customer_id
WHERE p.order_date < b.join_date
"""


def purchases_after_joining(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """Members' purchases strictly after their join date, with it: adds ``join_date``."""
    bag = _member_window(purchases, members, 1, None)
    return expand(bag.select(*KEYS, "join_date", "units"))


PURCHASES_AFTER_JOINING_SQL = """
SELECT p.customer_id, p.order_date, p.product_id, b.join_date
FROM purchases p JOIN members b ON p.customer_id = b.customer_id
WHERE p.order_date > b.join_date
"""


def welcome_window_purchases(purchases: DataFrame, members: DataFrame, last_day: int = 7) -> DataFrame:
    """Members' purchases from the join day through ``last_day`` days later, sorted by customer and day."""
    bag = _member_window(purchases, members, 0, last_day)
    return expand(bag.select(*KEYS, "join_date", "units")).orderBy("customer_id", "order_date")


WELCOME_WINDOW_PURCHASES_SQL = """
SELECT p.customer_id, p.order_date, p.product_id, b.join_date
FROM purchases p JOIN members b ON p.customer_id = b.customer_id
WHERE p.order_date BETWEEN b.join_date AND b.join_date + INTERVAL 7 DAY
ORDER BY p.customer_id, p.order_date
"""


def nearest_after(purchases: DataFrame, members: DataFrame, inclusive: bool = False) -> DataFrame:
    """Weighted bag of each member's purchases on the nearest day after joining (all ties)."""
    return _nearest(purchases, members, "forward", inclusive, keep_ties=True)


def nearest_purchases_after_joining(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """Each member's purchases on the earliest day strictly after joining, ties and repeats kept."""
    return expand(nearest_after(purchases, members).select(*KEYS, "join_date", "units"))


NEAREST_PURCHASES_AFTER_JOINING_SQL = """
WITH after AS (
  SELECT p.customer_id, p.order_date, p.product_id, b.join_date,
    RANK() OVER (PARTITION BY p.customer_id ORDER BY p.order_date) AS rk
  FROM purchases p JOIN members b ON p.customer_id = b.customer_id
  WHERE p.order_date > b.join_date
)
SELECT customer_id, order_date, product_id, join_date FROM after WHERE rk = 1
"""


def nearest_before(purchases: DataFrame, members: DataFrame, keep_ties: bool = False) -> DataFrame:
    """Each member's purchase(s) on the latest day strictly before joining.

    Without ``keep_ties`` exactly one is picked: the lowest product id (null
    first) on that day.
    """
    return _nearest(purchases, members, "backward", False, keep_ties)


def nearest_purchase_before_joining(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """Exactly one purchase per member, the nearest strictly before joining: adds ``join_date``."""
    return nearest_before(purchases, members).select(*KEYS, "join_date")


NEAREST_PURCHASE_BEFORE_JOINING_SQL = """
WITH before AS (
  SELECT p.customer_id, p.order_date, p.product_id, b.join_date,
    ROW_NUMBER() OVER (PARTITION BY p.customer_id ORDER BY p.order_date DESC, p.product_id ASC NULLS FIRST) AS rn
  FROM purchases p JOIN members b ON p.customer_id = b.customer_id
  WHERE p.order_date < b.join_date
)
SELECT customer_id, order_date, product_id, join_date FROM before WHERE rn = 1
"""


def first_purchase_after_joining(
    purchases: DataFrame, members: DataFrame, menu: DataFrame, inclusive: bool = False
) -> DataFrame:
    """Names of everything bought on a member's first purchase day after joining.

    ``inclusive`` counts the join day itself.  The menu is consulted after the
    pick, so unknown products are dropped and not replaced.
    """
    picked = nearest_after(purchases, members, inclusive)
    named = _with_menu(picked.select("customer_id", "product_id", "units"), menu, "product_name")
    return expand(named.select("customer_id", "product_name", "units"))


FIRST_PURCHASE_AFTER_JOINING_SQL = """
WITH after AS (
  SELECT p.customer_id, p.product_id, RANK() OVER (PARTITION BY p.customer_id ORDER BY p.order_date) AS rk
  FROM purchases p JOIN members b ON p.customer_id = b.customer_id
  WHERE p.order_date > b.join_date
)
SELECT a.customer_id, m.product_name FROM after a JOIN menu m ON a.product_id = m.product_id WHERE a.rk = 1
"""

FIRST_PURCHASE_FROM_JOINING_SQL = """
WITH after AS (
  SELECT p.customer_id, p.product_id, RANK() OVER (PARTITION BY p.customer_id ORDER BY p.order_date) AS rk
  FROM purchases p JOIN members b ON p.customer_id = b.customer_id
  WHERE p.order_date >= b.join_date
)
SELECT a.customer_id, m.product_name FROM after a JOIN menu m ON a.product_id = m.product_id WHERE a.rk = 1
"""


def last_purchase_before_joining(
    purchases: DataFrame, members: DataFrame, menu: DataFrame, keep_ties: bool = False
) -> DataFrame:
    """Name of the product (or, with ``keep_ties``, all products) of a member's last day before joining."""
    picked = nearest_before(purchases, members, keep_ties)
    named = _with_menu(picked.select("customer_id", "product_id", "units"), menu, "product_name")
    if keep_ties:
        return expand(named.select("customer_id", "product_name", "units"))
    return named.select("customer_id", "product_name")


LAST_PURCHASE_BEFORE_JOINING_SQL = """
WITH before AS (
  SELECT p.customer_id, p.product_id,
    ROW_NUMBER() OVER (PARTITION BY p.customer_id ORDER BY p.order_date DESC, p.product_id ASC NULLS FIRST) AS rn
  FROM purchases p JOIN members b ON p.customer_id = b.customer_id
  WHERE p.order_date < b.join_date
)
SELECT f.customer_id, m.product_name FROM before f JOIN menu m ON f.product_id = m.product_id WHERE f.rn = 1
"""

LAST_PURCHASE_BEFORE_JOINING_ALL_TIES_SQL = """
WITH before AS (
  SELECT p.customer_id, p.product_id, RANK() OVER (PARTITION BY p.customer_id ORDER BY p.order_date DESC) AS rk
  FROM purchases p JOIN members b ON p.customer_id = b.customer_id
  WHERE p.order_date < b.join_date
)
SELECT f.customer_id, m.product_name FROM before f JOIN menu m ON f.product_id = m.product_id WHERE f.rk = 1
"""


def spend_before_joining(purchases: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """Items and spend per member before joining: ``customer_id, item_count, total_sale_before_membership``."""
    bag = _member_window(purchases, members, None, -1)
    priced = _with_menu(bag, menu, "price")
    return priced.groupBy("customer_id").agg(
        F.sum("units").alias("item_count"),
        F.sum(F.col("price") * F.col("units")).cast("decimal(20,2)").alias("total_sale_before_membership"),
    )


SPEND_BEFORE_JOINING_SQL = """
SELECT p.customer_id, COUNT(*) AS item_count, CAST(SUM(m.price) AS DECIMAL(20,2)) AS total_sale_before_membership
FROM purchases p JOIN members b ON p.customer_id = b.customer_id JOIN menu m ON p.product_id = m.product_id
WHERE p.order_date < b.join_date
GROUP BY p.customer_id
"""


def member_priced_purchases(purchases: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """Members' purchases with join date, product name and price; no date test, so null days stay."""
    bag = _member_rows(purchases, members)
    priced = _with_menu(bag, menu, "product_name", "price")
    return expand(priced.select(*KEYS, "join_date", "product_name", "price", "units"))


MEMBER_PRICED_PURCHASES_SQL = """
SELECT p.customer_id, p.order_date, p.product_id, b.join_date, m.product_name, m.price
FROM purchases p JOIN members b ON p.customer_id = b.customer_id JOIN menu m ON p.product_id = m.product_id
"""


def member_before_after_summary(purchases: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """Per member, items and spend before joining, on the join day and after it.

    Columns ``customer_id, join_date, items_before, spend_before,
    items_join_day, spend_join_day, items_after, spend_after``; a period
    without purchases shows 0 items and 0.00 spend.
    """
    bag = _member_rows(purchases, members).where(
        F.col("order_date").isNotNull() & F.col("join_date").isNotNull()
    )
    priced = _with_menu(bag, menu, "price")
    d, j = F.col("order_date"), F.col("join_date")
    periods = {"before": d < j, "join_day": d == j, "after": d > j}
    aggs = []
    for name, cond in periods.items():
        aggs.append(F.sum(F.when(cond, F.col("units")).otherwise(F.lit(0))).alias(f"items_{name}"))
        aggs.append(
            F.coalesce(F.sum(F.when(cond, F.col("price") * F.col("units"))), F.lit(0))
            .cast("decimal(20,2)")
            .alias(f"spend_{name}")
        )
    return priced.groupBy("customer_id", "join_date").agg(*aggs)


MEMBER_BEFORE_AFTER_SUMMARY_SQL = """
SELECT p.customer_id, b.join_date,
  COUNT(*) FILTER (WHERE p.order_date < b.join_date) AS items_before,
  CAST(COALESCE(SUM(m.price) FILTER (WHERE p.order_date < b.join_date), 0) AS DECIMAL(20,2)) AS spend_before,
  COUNT(*) FILTER (WHERE p.order_date = b.join_date) AS items_join_day,
  CAST(COALESCE(SUM(m.price) FILTER (WHERE p.order_date = b.join_date), 0) AS DECIMAL(20,2)) AS spend_join_day,
  COUNT(*) FILTER (WHERE p.order_date > b.join_date) AS items_after,
  CAST(COALESCE(SUM(m.price) FILTER (WHERE p.order_date > b.join_date), 0) AS DECIMAL(20,2)) AS spend_after
FROM purchases p JOIN members b ON p.customer_id = b.customer_id JOIN menu m ON p.product_id = m.product_id
WHERE p.order_date IS NOT NULL AND b.join_date IS NOT NULL
GROUP BY p.customer_id, b.join_date
"""
