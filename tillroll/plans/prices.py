"""What each product cost over time, and the monthly accounts at those prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.joins import anchor_join, fits

SECONDS_PER_DAY = 86400


def price_history(menu: DataFrame, menu_updates: DataFrame) -> DataFrame:
    """``product_id, price, valid_from, valid_to``: one row per product and unbroken stretch of one price.

    The menu price holds until the product's first update (``valid_from`` is
    null), each update's price from its time on; of updates at the same time
    the highest price counts.  A null price is a value like any other, and an
    update that leaves the price as it was starts no new row.  ``valid_to`` is
    exclusive and null for the price that still holds.
    """
    known = menu.select("product_id", "price", F.lit(None).cast("timestamp").alias("valid_from"))
    updated = (
        menu_updates.groupBy("product_id", F.col("updated_at").alias("valid_from"))
        .agg(F.max("price").alias("price"))
        .select("product_id", "price", "valid_from")
    )
    in_time = Window.partitionBy("product_id").orderBy(F.col("valid_from").asc_nulls_first())
    changes = (
        known.unionByName(updated)
        .withColumn("first", F.row_number().over(in_time) == 1)
        .withColumn("previous", F.lag("price").over(in_time))
        .where(F.col("first") | ~F.col("price").eqNullSafe(F.col("previous")))
    )
    return changes.select(
        "product_id",
        F.col("price").cast("decimal(10,2)").alias("price"),
        "valid_from",
        F.lead("valid_from").over(in_time).alias("valid_to"),
    )


MENU_PRICE_HISTORY_SQL = """
WITH prices AS (
  SELECT product_id, price, NULL::TIMESTAMP AS valid_from FROM menu
  UNION ALL
  SELECT product_id, MAX(price), timezone('UTC', updated_at) FROM menu_updates GROUP BY product_id, updated_at
), compared AS (
  SELECT *, ROW_NUMBER() OVER w AS place, LAG(price) OVER w AS previous
  FROM prices WINDOW w AS (PARTITION BY product_id ORDER BY valid_from NULLS FIRST)
)
SELECT product_id, price, valid_from,
  LEAD(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from NULLS FIRST) AS valid_to
FROM compared WHERE place = 1 OR price IS DISTINCT FROM previous
"""


def _with_price_of_day(sales: DataFrame, menu: DataFrame, menu_updates: DataFrame) -> DataFrame:
    """``sales`` with the ``price`` of their product when their ``order_date`` began (UTC), null if it had none."""
    prices = price_history(menu, menu_updates).withColumnRenamed("product_id", "priced_id")
    start = F.timestamp_seconds(F.unix_date("order_date").cast("long") * SECONDS_PER_DAY)
    valid = (
        (F.col("product_id") == F.col("priced_id"))
        & (F.col("valid_from").isNull() | (F.col("valid_from") <= start))
        & (F.col("valid_to").isNull() | (start < F.col("valid_to")))
    )
    return sales.join(F.broadcast(prices) if fits(prices) else prices, valid, "left")


def utc_day(time: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(time)) / SECONDS_PER_DAY).cast("int"))


def monthly_sales(purchases: DataFrame, menu: DataFrame, menu_updates: DataFrame, members: DataFrame) -> DataFrame:
    """``month, units, unpriced_units, customers, revenue, member_revenue`` per calendar month of purchase.

    Each purchase counts at the price valid when its day began (UTC);
    purchases without such a price are units without revenue.  Member revenue
    comes from customers who had joined by that day.  Null-dated purchases
    belong to no month.

    Purchases are summed per day, product and membership before prices are
    looked up, so the price join sees a table bounded by the catalogue.
    """
    dated = purchases.where(F.col("order_date").isNotNull()).select("customer_id", "order_date", "product_id")
    joined = anchor_join(
        dated,
        members.select("customer_id", "join_date"),
        "customer_id",
        ["customer_id", "order_date", "product_id"],
        how="left",
    )
    by_member = F.coalesce(F.col("join_date") <= F.col("order_date"), F.lit(False)).alias("by_member")
    sales = joined.groupBy("order_date", "product_id", by_member).agg(F.sum("units").alias("units"))
    month = F.trunc("order_date", "month").alias("month")
    amount = F.col("price") * F.col("units")
    zero = F.lit(0).cast("decimal(20,2)")
    totals = (
        _with_price_of_day(sales, menu, menu_updates)
        .groupBy(month)
        .agg(
            F.sum("units").alias("units"),
            F.coalesce(F.sum(F.when(F.col("price").isNull(), F.col("units"))), F.lit(0)).alias("unpriced_units"),
            F.coalesce(F.sum(amount).cast("decimal(20,2)"), zero).alias("revenue"),
            F.coalesce(F.sum(F.when(F.col("by_member"), amount)).cast("decimal(20,2)"), zero).alias("member_revenue"),
        )
    )
    customers = dated.groupBy(month).agg(F.count_distinct("customer_id").alias("customers"))
    return totals.join(customers, "month").select(
        "month", "units", "unpriced_units", "customers", "revenue", "member_revenue"
    )


MONTHLY_SALES_REPORT_SQL = f"""
WITH history AS ({MENU_PRICE_HISTORY_SQL}), sold AS (
  SELECT date_trunc('month', p.order_date)::DATE AS month, p.customer_id, h.price, b.join_date <= p.order_date AS by_member
  FROM purchases p
  LEFT JOIN history h ON p.product_id = h.product_id
    AND (h.valid_from IS NULL OR h.valid_from <= p.order_date::TIMESTAMP)
    AND (h.valid_to IS NULL OR p.order_date::TIMESTAMP < h.valid_to)
  LEFT JOIN members b ON p.customer_id = b.customer_id
  WHERE p.order_date IS NOT NULL
)
SELECT month, COUNT(*) AS units, COUNT(*) - COUNT(price) AS unpriced_units, COUNT(DISTINCT customer_id) AS customers,
  CAST(COALESCE(SUM(price), 0) AS DECIMAL(20,2)) AS revenue,
  CAST(COALESCE(SUM(price) FILTER (WHERE by_member), 0) AS DECIMAL(20,2)) AS member_revenue
FROM sold GROUP BY month
"""


def monthly_sales_as_known(purchases: DataFrame, menu: DataFrame, menu_updates: DataFrame) -> DataFrame:
    """``month, known_month, units, revenue``: each month's accounts as they stood at the end of later months.

    A purchase counts in the month of its ``order_date`` from the month on in
    which its record arrived (UTC), at the price valid when its day began.
    Every month has a row for itself and for each later month up to the last
    in which anything arrived, so that the figures of one month can be read
    as they grew.  Null-dated purchases belong to no month.

    Purchases are counted per day, product and month of arrival before prices
    are looked up, and running sums only see a row per pair of months.
    """
    month, arrived = F.trunc("order_date", "month"), F.trunc(utc_day("received_at"), "month")
    last = purchases.agg(F.max(arrived)).scalar()
    sales = (
        purchases.where(F.col("order_date").isNotNull())
        .groupBy("order_date", "product_id", F.greatest(month, arrived).alias("known_month"))
        .agg(F.count(F.lit(1)).alias("added"))
    )
    growth = (
        _with_price_of_day(sales, menu, menu_updates)
        .groupBy(month.alias("month"), "known_month")
        .agg(F.sum("added").alias("added"), F.sum(F.col("price") * F.col("added")).alias("earned"))
    )
    months = growth.select("month").distinct().withColumn("last", last).where("month <= last")
    every = months.select("month", F.explode(F.sequence("month", "last", F.make_ym_interval(F.lit(0), F.lit(1)))).alias("known_month"))
    so_far = Window.partitionBy("month").orderBy("known_month")
    return every.join(growth, ["month", "known_month"], "left").select(
        "month",
        "known_month",
        F.coalesce(F.sum("added").over(so_far), F.lit(0)).alias("units"),
        F.coalesce(F.sum("earned").over(so_far), F.lit(0)).cast("decimal(20,2)").alias("revenue"),
    )


MONTHLY_SALES_AS_KNOWN_SQL = f"""
WITH history AS ({MENU_PRICE_HISTORY_SQL}), sold AS (
  SELECT date_trunc('month', p.order_date)::DATE AS month, timezone('UTC', p.received_at) AS received_at, h.price
  FROM purchases p LEFT JOIN history h ON p.product_id = h.product_id
    AND (h.valid_from IS NULL OR h.valid_from <= p.order_date::TIMESTAMP)
    AND (h.valid_to IS NULL OR p.order_date::TIMESTAMP < h.valid_to)
  WHERE p.order_date IS NOT NULL
), pairs AS (
  SELECT month, UNNEST(generate_series(month::TIMESTAMP, (SELECT MAX(timezone('UTC', received_at)) FROM purchases), INTERVAL 1 MONTH))::DATE AS known_month
  FROM (SELECT DISTINCT month FROM sold)
)
SELECT p.month, known_month, COUNT(s.month) AS units, CAST(COALESCE(SUM(price), 0) AS DECIMAL(20,2)) AS revenue
FROM pairs p LEFT JOIN sold s ON s.month = p.month AND s.received_at < known_month + INTERVAL 1 MONTH
GROUP BY p.month, known_month
"""


def price_change_effect(purchases: DataFrame, menu: DataFrame, menu_updates: DataFrame, days: int = 28) -> DataFrame:
    """How units sold moved in the ``days`` after each price change, against the ``days`` before it.

    One row per change from one price to another: ``product_id, changed_at,
    old_price, new_price, units_before, units_after``, the day of the change
    itself left out; ``other_before`` and ``other_after`` are the same for all
    menu products without a new price from ``days`` before to ``days`` after
    that day.  ``effect`` divides the product's growth by theirs: 1 means
    that the change made no difference.  It is null where a count to divide
    by is 0.

    The unchanged products are not added up one by one for each change: their
    sum is that of the whole menu less the few products that changed.
    """
    in_time = Window.partitionBy("product_id").orderBy(F.col("valid_from").asc_nulls_first())
    history = price_history(menu, menu_updates).withColumn("old_price", F.lag("price").over(in_time))
    history = history.where(F.col("valid_from").isNotNull()).withColumn("day", utc_day("valid_from"))
    changes = history.where(F.col("old_price").isNotNull() & F.col("price").isNotNull())
    dates = changes.select("day").distinct()

    def around(first: int) -> Column:
        """The days before and after ``day``, from ``first`` days away on."""
        return F.explode(F.array(*[F.date_add("day", side * away) for side in (-1, 1) for away in range(first, days + 1)]))

    changed = history.select("product_id", around(0).alias("day")).distinct().join(dates, "day", "left_semi")
    sold = purchases.groupBy("product_id", "order_date").agg(F.count(F.lit(1)).alias("units"))
    on_menu = menu.select("product_id")

    def sums(spans: DataFrame, units: DataFrame, keys: list[str], before: str, after: str) -> DataFrame:
        """``keys`` of ``spans`` with the ``units`` sold before and after their ``day``."""
        near = spans.select(*keys, around(1).alias("order_date")).join(units, [k for k in keys if k != "day"] + ["order_date"])
        early = F.col("order_date") < F.col("day")
        totals = near.groupBy(*keys).agg(F.sum(F.when(early, F.col("units"))).alias(before), F.sum(F.when(~early, F.col("units"))).alias(after))
        return spans.join(totals, keys, "left").fillna(0, [before, after])

    own = sums(changed, sold, ["product_id", "day"], "units_before", "units_after")
    menu_sold = sold.join(on_menu, "product_id", "left_semi").groupBy("order_date").agg(F.sum("units").alias("units"))
    every = sums(dates, menu_sold, ["day"], "menu_before", "menu_after")
    left_out = own.join(on_menu, "product_id", "left_semi").groupBy("day").agg(F.sum("units_before").alias("out_before"), F.sum("units_after").alias("out_after"))
    others = every.join(left_out, "day", "left").select(
        "day",
        *[(F.col(f"menu_{side}") - F.coalesce(f"out_{side}", F.lit(0))).alias(f"other_{side}") for side in ("before", "after")],
    )
    growth = (F.col("units_after") / F.nullif("units_before", F.lit(0))) / (
        F.nullif("other_after", F.lit(0)) / F.nullif("other_before", F.lit(0))
    )
    return (
        changes.join(own, ["product_id", "day"])
        .join(others, "day")
        .select(
            "product_id",
            F.col("valid_from").alias("changed_at"),
            "old_price",
            F.col("price").alias("new_price"),
            *["units_before", "units_after", "other_before", "other_after"],
            growth.alias("effect"),
        )
    )


PRICE_CHANGE_EFFECT_SQL = f"""
WITH history AS ({MENU_PRICE_HISTORY_SQL}), changes AS (
  SELECT product_id, valid_from AS changed_at, valid_from::DATE AS day, price AS new_price,
    LAG(price) OVER (PARTITION BY product_id ORDER BY valid_from NULLS FIRST) AS old_price
  FROM history
), wanted AS (SELECT * FROM changes WHERE old_price IS NOT NULL AND new_price IS NOT NULL AND changed_at IS NOT NULL),
own AS (
  SELECT product_id, changed_at, COUNT(*) FILTER (WHERE order_date < day) AS units_before, COUNT(*) FILTER (WHERE order_date > day) AS units_after
  FROM wanted JOIN purchases USING (product_id) WHERE order_date BETWEEN day - 28 AND day + 28 GROUP BY ALL
), daily AS (
  SELECT product_id, order_date, COUNT(*) AS units FROM purchases SEMI JOIN menu USING (product_id) GROUP BY ALL
), others AS (
  SELECT d.day, SUM(units) FILTER (WHERE order_date < d.day) AS other_before, SUM(units) FILTER (WHERE order_date > d.day) AS other_after
  FROM (SELECT DISTINCT day FROM wanted) d JOIN daily s ON order_date BETWEEN d.day - 28 AND d.day + 28
  WHERE NOT EXISTS (SELECT 1 FROM changes c WHERE c.product_id = s.product_id AND c.day BETWEEN d.day - 28 AND d.day + 28)
  GROUP BY d.day
), counted AS (
  SELECT w.product_id, w.changed_at, old_price, new_price, COALESCE(units_before, 0) AS units_before, COALESCE(units_after, 0) AS units_after,
    COALESCE(other_before, 0)::BIGINT AS other_before, COALESCE(other_after, 0)::BIGINT AS other_after
  FROM wanted w LEFT JOIN own USING (product_id, changed_at) LEFT JOIN others USING (day)
)
SELECT *, (units_after::DOUBLE / NULLIF(units_before, 0)) / (NULLIF(other_after, 0)::DOUBLE / NULLIF(other_before, 0)) AS effect
FROM counted
"""
