"""Different customers of any period, from small stored summaries of each day.

A summary is a HyperLogLog sketch: it takes a few kilobytes however many
customers a day had, and the sketches of several days merge into that of all
of them, in which a customer who came on several days counts once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Base-two logarithm of a sketch's registers; estimates are off by about 1% (one standard error).
REGISTERS = 13
SUMMARY_SCHEMA = "day date, customers binary"


def write_daily_visitors(purchases: DataFrame, path: str) -> None:
    """Store a sketch of each day's customers in the new table ``path``; rows without customer or day are left out."""
    dated = purchases.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    days = dated.groupBy(F.col("order_date").alias("day")).agg(F.hll_sketch_agg("customer_id", F.lit(REGISTERS)).alias("customers"))
    days.write.parquet(path)


def visitors_between(spark: SparkSession, path: str, first_day: dt.date | str, last_day: dt.date | str) -> int:
    """About how many different customers came from ``first_day`` through ``last_day``."""
    days = spark.read.schema(SUMMARY_SCHEMA).parquet(path).where(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    return days.agg(F.hll_sketch_estimate(F.hll_union_agg("customers"))).first()[0] or 0


def visitors_by_period(spark: SparkSession, path: str) -> DataFrame:
    """``first_month, last_month, approx_customers`` for each pair of months with a purchase, the first not later.

    Months are merged from days once, and each period is the one that ends a
    month earlier merged with its last month.
    """
    days = spark.read.schema(SUMMARY_SCHEMA).parquet(path)
    months = days.groupBy(F.trunc("day", "month").alias("last_month")).agg(F.hll_union_agg("customers").alias("customers"))
    # A list as long as the calendar.
    firsts = months.agg(F.array_sort(F.collect_list("last_month")).alias("months")).scalar()
    periods = months.withColumn("months", firsts).select(
        F.explode(F.filter("months", lambda first: first <= F.col("last_month"))).alias("first_month"), "last_month", "customers"
    )
    so_far = Window.partitionBy("first_month").orderBy("last_month")
    merged = F.hll_union_agg("customers").over(so_far)
    return periods.select("first_month", "last_month", F.hll_sketch_estimate(merged).alias("approx_customers"))


#: Exact counts, for comparison.
CUSTOMERS_BY_PERIOD_SQL = """
WITH visits AS (
  SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS month FROM purchases
  WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), months AS (SELECT DISTINCT month FROM visits)
SELECT a.month AS first_month, b.month AS last_month, COUNT(DISTINCT customer_id) AS customers
FROM months a JOIN months b ON a.month <= b.month JOIN visits v ON v.month BETWEEN a.month AND b.month
GROUP BY ALL
"""
