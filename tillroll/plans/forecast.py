"""How likely each customer is to come back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A group of customers counts as if it held this many more who return at the overall rate.
PRIOR_CUSTOMERS = 5.0


def _doubling(value: Column) -> Column:
    """0, 1, 2, ... for values from 0, 1, 3, 7, ... on."""
    return F.floor(F.log2(value + 1)).cast("int")


def return_forecast(purchases: DataFrame, cutoff: dt.date | str = "2023-09-30", horizon: int = 92) -> DataFrame:
    """``customer_id, return_probability, returned`` for each customer with a purchase by ``cutoff``.

    Customers are grouped by the time since their last visit and by their
    visit days of the past year.  The share of each group that came back
    within ``horizon`` days is learned one horizon earlier, from purchases by
    the cutoff alone, and applied to the groups at the cutoff.  ``returned``
    tells who did come within the horizon after it.  Without any earlier
    customers the probability is a half.  Rows without customer or day are
    left out.

    Purchases are reduced to visit days first, so a heavy account costs one
    row per day.
    """
    now = F.lit(cutoff).cast("date")
    day = F.col("order_date")
    days = (
        purchases.where(F.col("customer_id").isNotNull() & (day <= F.date_add(now, horizon)))
        .select("customer_id", "order_date")
        .distinct()
    )

    def standing(moment: Column) -> Column:
        """A customer's groups at ``moment``, and whether they bought in the horizon after it."""
        past = day <= moment
        return F.struct(
            _doubling(F.datediff(moment, F.max(F.when(past, day)))).alias("away"),
            _doubling(F.count_if(past & (day > F.date_sub(moment, 365)))).alias("visits"),
            F.max((day > moment) & (day <= F.date_add(moment, horizon))).alias("returned"),
        )

    customers = days.groupBy("customer_id").agg(
        standing(F.date_sub(now, horizon)).alias("before"), standing(now).alias("now")
    )
    learned = customers.where("before.away is not null").select("before.*")
    came = F.col("returned").cast("double")
    overall = F.coalesce(learned.agg(F.avg(came)).scalar(), F.lit(0.5))
    groups = learned.groupBy("away", "visits").agg(F.sum(came).alias("came"), F.count(F.lit(1)).alias("size"))
    known = F.coalesce("came", F.lit(0.0)) + PRIOR_CUSTOMERS * overall
    # Both groups are logarithms, so there are at most a few hundred combinations to broadcast.
    return (
        customers.where("now.away is not null")
        .select("customer_id", "now.*")
        .join(F.broadcast(groups), ["away", "visits"], "left")
        .select(
            "customer_id",
            (known / (F.coalesce("size", F.lit(0)) + PRIOR_CUSTOMERS)).alias("return_probability"),
            "returned",
        )
    )
