"""How much of each product the next days will need."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import dimension_join

#: Days from which a product's level is learned; those further back count less, by half every ``HALF_LIFE`` days.
MEMORY_DAYS = 364
HALF_LIFE = 91
#: A weekday counts as if it had this many more units sold at the average rate.
PRIOR_UNITS = 50.0


def demand_forecast(purchases: DataFrame, menu: DataFrame, cutoff: dt.date | str = "2023-12-17", horizon: int = 14) -> DataFrame:
    """``product_id, day, expected_units, actual_units`` for each menu product and day after ``cutoff``.

    A day's expectation is the product's level, a mean of its daily units in
    which recent days count more, times the weekday's factor, the share of all
    sales that fall on that weekday.  Both are learned from purchases dated
    through the cutoff; products without sales are expected to sell nothing.
    ``actual_units`` are those sold since, to measure the error.

    Purchases are counted per product and day before anything else.
    """
    now = F.lit(cutoff).cast("date")
    ids = menu.select("product_id")
    dated = purchases.where(F.col("order_date").between(F.date_sub(now, MEMORY_DAYS - 1), F.date_add(now, horizon)))
    sold = dimension_join(dated.select("product_id", "order_date"), ids, "product_id").groupBy("product_id", "order_date").agg(F.count(F.lit(1)).alias("units"))
    past = sold.where(F.col("order_date") <= now)
    weight = F.pow(F.lit(0.5), F.datediff(now, F.col("order_date")) / HALF_LIFE)
    # Before its first sale a product may not have been on sale.
    age = F.datediff(now, F.min("order_date")) + 1
    all_weights = (1 - F.pow(F.lit(0.5), age / HALF_LIFE)) / (1 - 0.5 ** (1 / HALF_LIFE))
    levels = past.groupBy("product_id").agg((F.sum(F.col("units") * weight) / all_weights).alias("level"))
    weekdays = past.groupBy(F.weekday("order_date").alias("weekday")).agg(F.sum("units").cast("double").alias("units"))
    average = F.coalesce(weekdays.agg(F.sum("units") / 7).scalar(), F.lit(0.0))
    factors = weekdays.select("weekday", ((F.col("units") + PRIOR_UNITS) / (average + PRIOR_UNITS)).alias("factor"))
    days = ids.select("product_id", F.explode(F.sequence(F.date_add(now, 1), F.date_add(now, horizon))).alias("day"))
    return (
        days.join(levels, "product_id", "left")
        .withColumn("weekday", F.weekday("day"))
        .join(F.broadcast(factors), "weekday", "left")  # seven rows at most
        .join(sold.select("product_id", F.col("order_date").alias("day"), "units"), ["product_id", "day"], "left")
        .select(
            "product_id",
            "day",
            (F.coalesce("level", F.lit(0.0)) * F.coalesce("factor", F.lit(1.0))).alias("expected_units"),
            F.coalesce("units", F.lit(0)).alias("actual_units"),
        )
    )
