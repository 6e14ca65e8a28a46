"""Engagement: how recently customers came, and how enrolment cohorts keep buying.

Both aggregate the log down to distinct (customer, day) or (customer, month)
pairs before anything else, so a heavy account costs one row per day or
month, not one per purchase.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.joins import anchor_join, dimension_join


def customer_recency(
    purchases: DataFrame, menu: DataFrame, as_of: dt.date | str = "2023-12-31", trailing_days: int = 90
) -> DataFrame:
    """Recency, frequency and spend per customer as of a day.

    Columns ``customer_id, last_visit, days_since_last_visit, recent_visits,
    recent_spend``: the last purchase day on or before ``as_of``, the days
    from it to ``as_of``, and the visit days and menu spend in the
    ``trailing_days`` days ending on ``as_of``.  One row per customer with a
    dated purchase on or before ``as_of``; later purchases are ignored.
    """
    day = F.lit(as_of).cast("date")
    start = F.date_sub(day, trailing_days - 1)
    dated = purchases.where(F.col("order_date") <= day).select("customer_id", "order_date", "product_id")
    priced = dimension_join(dated, menu.select("product_id", "price"), "product_id", "left")
    recent = F.col("order_date") >= start
    days = priced.groupBy("customer_id", "order_date").agg(F.sum("price").alias("spend"))
    return days.groupBy("customer_id").agg(
        F.max("order_date").alias("last_visit"),
        F.datediff(day, F.max("order_date")).alias("days_since_last_visit"),
        F.count(F.when(recent, F.lit(1))).alias("recent_visits"),
        F.coalesce(F.sum(F.when(recent, F.col("spend"))), F.lit(0)).cast("decimal(20,2)").alias("recent_spend"),
    )


CUSTOMER_RECENCY_SQL = """
WITH days AS (
  SELECT p.customer_id, p.order_date, SUM(m.price) AS spend
  FROM purchases p LEFT JOIN menu m ON p.product_id = m.product_id
  WHERE p.order_date <= DATE '2023-12-31'
  GROUP BY p.customer_id, p.order_date
)
SELECT customer_id, MAX(order_date) AS last_visit,
  DATE_DIFF('day', MAX(order_date), DATE '2023-12-31') AS days_since_last_visit,
  COUNT(*) FILTER (WHERE order_date >= DATE '2023-12-31' - INTERVAL 89 DAY) AS recent_visits,
  CAST(COALESCE(SUM(spend) FILTER (WHERE order_date >= DATE '2023-12-31' - INTERVAL 89 DAY), 0) AS DECIMAL(20,2)) AS recent_spend
FROM days
GROUP BY customer_id
"""


def _month_number(col: str):
    return F.year(col) * 12 + F.month(col) - 1


def member_cohort_retention(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """Share of each enrolment month's members who bought in each later month.

    Columns ``cohort_month, months_since_joining, cohort_members,
    active_members, retention``: ``cohort_month`` is the first day of the
    join month, ``months_since_joining`` counts calendar months from it (0 is
    the join month itself), ``active_members`` the members of the cohort with
    a purchase on or after their join day in that month.  Members with a null
    join date belong to no cohort.
    """
    enrolled = members.where(F.col("join_date").isNotNull()).select("customer_id", "join_date")
    cohorts = enrolled.groupBy(F.trunc("join_date", "month").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("cohort_members")
    )
    months = (
        purchases.where(F.col("order_date").isNotNull())
        .select("customer_id", _month_number("order_date").alias("month"), "order_date")
        .groupBy("customer_id", "month")
        .agg(F.max("order_date").alias("order_date"))
    )
    joined = anchor_join(months, enrolled, "customer_id", ["customer_id", "month", "order_date"])
    active = (
        joined.where(F.col("order_date") >= F.col("join_date"))
        .select(
            F.trunc("join_date", "month").alias("cohort_month"),
            (F.col("month") - _month_number("join_date")).alias("months_since_joining"),
            "customer_id",
        )
        .groupBy("cohort_month", "months_since_joining")
        .agg(F.count_distinct("customer_id").alias("active_members"))
    )
    return active.join(cohorts, "cohort_month").select(
        "cohort_month",
        "months_since_joining",
        "cohort_members",
        "active_members",
        F.round(F.col("active_members") / F.col("cohort_members"), 6).alias("retention"),
    )


MEMBER_COHORT_RETENTION_SQL = """
WITH enrolled AS (
  SELECT customer_id, join_date FROM members WHERE join_date IS NOT NULL
), cohorts AS (
  SELECT date_trunc('month', join_date)::DATE AS cohort_month, COUNT(*) AS cohort_members FROM enrolled GROUP BY 1
), active AS (
  SELECT date_trunc('month', b.join_date)::DATE AS cohort_month,
    (year(p.order_date) * 12 + month(p.order_date)) - (year(b.join_date) * 12 + month(b.join_date)) AS months_since_joining,
    COUNT(DISTINCT p.customer_id) AS active_members
  FROM purchases p JOIN enrolled b ON p.customer_id = b.customer_id
  WHERE p.order_date >= b.join_date
  GROUP BY 1, 2
)
SELECT a.cohort_month, a.months_since_joining, c.cohort_members, a.active_members,
  ROUND(a.active_members / c.cohort_members, 6) AS retention
FROM active a JOIN cohorts c ON a.cohort_month = c.cohort_month
"""


def visit_streaks(purchases: DataFrame) -> DataFrame:
    """``customer_id, streak_weeks, first_week``: each customer's longest run of weeks with a visit in every one.

    Weeks begin on Monday; ``first_week`` is the Monday of the run's first
    week, the earliest of equally long runs.  Rows without customer or day are
    left out.

    Purchases are reduced to the weeks of each customer first, whose number
    is bounded by the calendar.  In a run, week number and position grow alike,
    so their difference tells runs apart.
    """
    dated = purchases.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    weeks = dated.select("customer_id", F.trunc("order_date", "week").alias("week")).distinct()
    place = F.row_number().over(Window.partitionBy("customer_id").orderBy("week"))
    runs = (
        weeks.withColumn("run", F.date_sub("week", 7 * place))
        .groupBy("customer_id", "run")
        .agg(F.count(F.lit(1)).cast("int").alias("streak_weeks"), F.min("week").alias("first_week"))
    )
    longest = F.min_by(F.struct("streak_weeks", "first_week"), F.struct(-F.col("streak_weeks"), "first_week"))
    return runs.groupBy("customer_id").agg(longest.alias("best")).select("customer_id", "best.*")


VISIT_STREAKS_SQL = """
WITH weeks AS (
  SELECT DISTINCT customer_id, date_trunc('week', order_date)::DATE AS week FROM purchases
  WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), runs AS (
  SELECT customer_id, MIN(week) AS first_week, COUNT(*) AS length FROM (
    SELECT *, week - 7 * ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY week)::INTEGER AS run FROM weeks
  ) GROUP BY customer_id, run
)
SELECT customer_id, CAST(length AS INTEGER) AS streak_weeks, first_week FROM runs
QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY length DESC, first_week) = 1
"""


def loyalty_program_effect(purchases: DataFrame, members: DataFrame, menu: DataFrame, months: int = 3) -> DataFrame:
    """Whether members spend more after joining than other customers do over the same months.

    One row per month in which anyone joined: ``join_month, members``, what
    they spent at menu prices in the ``months`` before and after that month
    (``member_spend_before, member_spend_after``), what customers who are no
    members spent then (``other_spend_before, other_spend_after``), and
    ``uplift``, the members' growth divided by the others': 1 means no
    difference.  It is null where a sum to divide by is 0.  Members without a
    join date are on neither side.
    """
    zero = F.lit(0).cast("decimal(20,2)")
    dated = purchases.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    anchors = members.select("customer_id", F.lit(True).alias("member"), F.trunc("join_date", "month").alias("join_month"))
    keys = ["customer_id", "order_date", "product_id"]
    bought = anchor_join(dated.select(*keys), anchors, "customer_id", keys, how="left")
    by_month = bought.groupBy("member", "join_month", F.trunc("order_date", "month").alias("month"), "product_id").agg(F.sum("units").alias("units"))
    spend = (
        dimension_join(by_month, menu.select("product_id", "price"), "product_id")
        .groupBy("member", "join_month", "month")
        .agg(F.sum(F.col("price") * F.col("units")).alias("spend"))
    )
    joined = anchors.where(F.col("join_month").isNotNull()).groupBy("join_month").agg(F.count(F.lit(1)).alias("members"))
    offsets = F.explode(F.array(*[F.lit(n) for n in range(-months, months + 1) if n]))
    # At most one row per pair of months from here on.
    spans = joined.select("join_month", offsets.alias("offset")).withColumn("month", F.add_months("join_month", F.col("offset")))

    def sums(side: DataFrame, keys: list[str], name: str) -> DataFrame:
        amount = [F.coalesce(F.sum(F.when(when, F.col("spend"))).cast("decimal(20,2)"), zero) for when in (F.col("offset") < 0, F.col("offset") > 0)]
        return spans.join(side, keys, "left").groupBy("join_month").agg(amount[0].alias(f"{name}_spend_before"), amount[1].alias(f"{name}_spend_after"))

    own = sums(spend.where(F.col("join_month").isNotNull()).select("join_month", "month", "spend"), ["join_month", "month"], "member")
    other = sums(spend.where(F.col("member").isNull()).select("month", "spend"), ["month"], "other")

    def growth(name: str) -> Column:
        before, after = (F.col(f"{name}_spend_{side}").cast("double") for side in ("before", "after"))
        return after / F.nullif(before, F.lit(0.0))

    uplift = growth("member") / F.nullif(growth("other"), F.lit(0.0))
    return joined.join(own, "join_month").join(other, "join_month").withColumn("uplift", uplift)


LOYALTY_PROGRAM_EFFECT_SQL = """
WITH priced AS (
  SELECT customer_id, date_trunc('month', order_date)::DATE AS month, SUM(price) AS spend
  FROM purchases JOIN menu USING (product_id)
  WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND price IS NOT NULL GROUP BY ALL
), joined AS (
  SELECT date_trunc('month', join_date)::DATE AS join_month, COUNT(*) AS members FROM members WHERE join_date IS NOT NULL GROUP BY ALL
), own AS (
  SELECT date_trunc('month', join_date)::DATE AS join_month, month, SUM(spend) AS spend FROM priced JOIN members USING (customer_id) GROUP BY ALL
), other AS (
  SELECT month, SUM(spend) AS spend FROM priced ANTI JOIN members USING (customer_id) GROUP BY ALL
), sums AS (
  SELECT join_month, members,
    (SELECT COALESCE(SUM(spend), 0) FROM own o WHERE o.join_month = j.join_month AND o.month < j.join_month AND o.month >= j.join_month - INTERVAL 3 MONTH)::DECIMAL(20,2) AS member_spend_before,
    (SELECT COALESCE(SUM(spend), 0) FROM own o WHERE o.join_month = j.join_month AND o.month > j.join_month AND o.month <= j.join_month + INTERVAL 3 MONTH)::DECIMAL(20,2) AS member_spend_after,
    (SELECT COALESCE(SUM(spend), 0) FROM other o WHERE o.month < j.join_month AND o.month >= j.join_month - INTERVAL 3 MONTH)::DECIMAL(20,2) AS other_spend_before,
    (SELECT COALESCE(SUM(spend), 0) FROM other o WHERE o.month > j.join_month AND o.month <= j.join_month + INTERVAL 3 MONTH)::DECIMAL(20,2) AS other_spend_after
  FROM joined j
)
SELECT *, (member_spend_after::DOUBLE / NULLIF(member_spend_before::DOUBLE, 0))
  / (NULLIF(other_spend_after::DOUBLE, 0) / NULLIF(other_spend_before::DOUBLE, 0)) AS uplift
FROM sums
"""
