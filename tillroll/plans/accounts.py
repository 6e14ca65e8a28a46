"""Customer accounts: ids that look like typing variants of another, and groups of similar customers."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.joins import dimension_join
from tillroll.session import stored


def plain_id(customer_id: str) -> Column:
    """``customer_id`` without white space and in lower case (both as Unicode defines them)."""
    return F.lower(F.regexp_replace(customer_id, r"(?U)\s+", ""))


def probable_duplicates(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """Ids in ``purchases`` that look like another account, with the account they probably belong to.

    Ids look alike if they differ in white space and case only.  The main one
    of them is a member before others, then has more purchases, then comes
    first in code-point order.  Columns ``customer_id, main_customer_id,
    purchases, main_purchases, main_is_member``; null and blank ids are left
    out.

    Purchases are counted per id first, and the main id is an aggregate joined
    back, so no task gathers the ids that look alike.
    """
    bought = purchases.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.count(F.lit(1)).alias("purchases"))
    known = members.where(F.col("customer_id").isNotNull()).select("customer_id", F.lit(True).alias("member"))
    ids = (
        bought.join(known, "customer_id", "full")
        .select("customer_id", F.coalesce("purchases", F.lit(0)).alias("purchases"), F.coalesce("member", F.lit(False)).alias("member"))
        .withColumn("plain", plain_id("customer_id"))
        .where("plain != ''")
    )
    order = F.struct(~F.col("member"), -F.col("purchases"), "customer_id")
    main = ids.groupBy("plain").agg(F.min_by(F.struct("customer_id", "purchases", "member"), order).alias("main"), F.count(F.lit(1)).alias("alike"))
    return (
        ids.where("purchases > 0")
        .join(main.where("alike > 1"), "plain")
        .where("customer_id != main.customer_id")
        .select(
            "customer_id",
            F.col("main.customer_id").alias("main_customer_id"),
            "purchases",
            F.col("main.purchases").alias("main_purchases"),
            F.col("main.member").alias("main_is_member"),
        )
    )


PROBABLE_DUPLICATES_SQL = r"""
WITH ids AS (
  SELECT customer_id, COUNT(*) FILTER (WHERE bought) AS purchases, BOOL_OR(NOT bought) AS member,
    LOWER(regexp_replace(customer_id, '[\s\v\x{85}\p{Z}]+', '', 'g')) AS plain
  FROM (SELECT customer_id, TRUE AS bought FROM purchases UNION ALL SELECT customer_id, FALSE FROM members)
  WHERE customer_id IS NOT NULL GROUP BY customer_id
), placed AS (
  SELECT *, FIRST_VALUE({'id': customer_id, 'n': purchases, 'm': member}) OVER (
    PARTITION BY plain ORDER BY member DESC, purchases DESC, customer_id) AS main
  FROM ids WHERE plain != ''
)
SELECT customer_id, main.id AS main_customer_id, purchases, main.n AS main_purchases, main.m AS main_is_member
FROM placed WHERE purchases > 0 AND customer_id != main.id
"""

MEASURES = ("days_since_visit", "visit_days", "spend")
#: Clusterings from different starting points, of which the tightest counts.
STARTS = 4


def customer_segments(purchases: DataFrame, menu: DataFrame, as_of: dt.date | str = "2023-12-31", segments: int = 5) -> DataFrame:
    """``customer_id, days_since_visit, visit_days, spend, segment``: customers in groups of similar habits.

    The three measures are taken on ``as_of`` from purchases up to that day;
    rows without customer or day are left out.  Customers are close if the
    logarithms of their measures are, each scaled to equal spread; ``segment``
    is the number of their group, from 1, in any order.  Customers with equal
    measures share one.

    The groups come from k-means over the distinct combinations of measures,
    weighted by their customers; with no more combinations than ``segments``
    each is a group of its own.
    """
    day = F.lit(as_of).cast("date")
    past = purchases.where(F.col("customer_id").isNotNull() & (F.col("order_date") <= day)).select("customer_id", "order_date", "product_id")
    days = dimension_join(past, menu.select("product_id", "price"), "product_id", "left").groupBy("customer_id", "order_date").agg(F.sum("price").alias("spend"))
    customers = stored(
        days.groupBy("customer_id").agg(
            F.datediff(day, F.max("order_date")).alias("days_since_visit"),
            F.count(F.lit(1)).alias("visit_days"),
            F.coalesce(F.sum("spend"), F.lit(0)).cast("decimal(20,2)").alias("spend"),
        ),
        "segments",
    )
    combinations = customers.select(*MEASURES).distinct()
    if combinations.limit(segments + 1).count() <= segments:
        numbers = combinations.withColumn("segment", F.row_number().over(Window.orderBy(*MEASURES)))
        return customers.join(numbers, list(MEASURES)).select("customer_id", *MEASURES, "segment")
    logs = {m: F.log1p(F.greatest(F.col(m).cast("double"), F.lit(0.0))) for m in MEASURES}
    spread = customers.agg(*[F.struct(F.avg(x).alias("mean"), F.stddev_pop(x).alias("width")).alias(m) for m, x in logs.items()]).first()
    scaled = [((logs[m] - spread[m]["mean"]) / (spread[m]["width"] or 1.0)).alias(f"scaled_{m}") for m in MEASURES]
    assembler = VectorAssembler(inputCols=[f"scaled_{m}" for m in MEASURES], outputCol="features")
    points = customers.groupBy(*MEASURES).agg(F.count(F.lit(1)).cast("double").alias("weight")).select("weight", *scaled)
    features = assembler.transform(points).select("features", "weight").cache()
    models = [KMeans(k=segments, seed=start, weightCol="weight", maxIter=30).fit(features) for start in range(STARTS)]
    features.unpersist()
    best = min(models, key=lambda model: model.summary.trainingCost)
    placed = best.transform(assembler.transform(customers.select("customer_id", *MEASURES, *scaled)))
    return placed.select("customer_id", *MEASURES, (F.col("prediction") + 1).alias("segment"))
