"""What is bought together, and what each customer may want to buy next."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import dimension_join
from tillroll.session import stored


def _baskets(purchases: DataFrame) -> DataFrame:
    """``products, visits``: each distinct set of products bought in one visit, and in how many visits it was."""
    rows = purchases.select("customer_id", "order_date", "received_at", "product_id").dropna(
        subset=["customer_id", "order_date", "product_id"]
    )
    return (
        rows.groupBy("customer_id", "order_date", "received_at")
        .agg(F.array_sort(F.collect_set("product_id")).alias("products"))
        .groupBy("products")
        .agg(F.count(F.lit(1)).alias("visits"))
    )


def bought_together(purchases: DataFrame) -> DataFrame:
    """``product_id, other_product_id, visits_together, lift`` for products that share a visit, lower id first.

    A visit is what one customer bought on one day in one till record; a
    product counts once in it.  ``lift`` compares the visits with both
    products to what chance would give if they were bought independently.
    Rows without customer, day or product are left out.

    Equal baskets are counted before pairs are formed, so the many visits
    that buy the same few dishes are paired once.
    """
    baskets = _baskets(purchases)
    singles = baskets.select(F.explode("products").alias("id"), "visits").groupBy("id").agg(F.sum("visits").alias("visits"))
    pairs = (
        baskets.select("products", "visits", F.posexplode("products").alias("place", "product_id"))
        .select("product_id", "visits", F.explode(F.slice("products", F.col("place") + 2, F.size("products"))).alias("other_product_id"))
        .groupBy("product_id", "other_product_id")
        .agg(F.sum("visits").alias("visits_together"))
    )
    for column, count in (("product_id", "visits_a"), ("other_product_id", "visits_b")):
        pairs = pairs.join(singles.select(F.col("id").alias(column), F.col("visits").alias(count)), column)
    every = baskets.agg(F.sum("visits")).scalar()
    chance = F.col("visits_a").cast("double") * F.col("visits_b")
    return pairs.select(
        "product_id",
        "other_product_id",
        "visits_together",
        (F.col("visits_together").cast("double") * every / chance).alias("lift"),
    )


BOUGHT_TOGETHER_SQL = """
WITH lines AS (
  SELECT DISTINCT customer_id, order_date, received_at, product_id FROM purchases
  WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND product_id IS NOT NULL
), singles AS (
  SELECT product_id, COUNT(*) AS visits FROM lines GROUP BY product_id
), pairs AS (
  SELECT a.product_id, b.product_id AS other_product_id, COUNT(*) AS visits_together
  FROM lines a JOIN lines b USING (customer_id, order_date, received_at)
  WHERE a.product_id < b.product_id GROUP BY ALL
)
SELECT p.product_id, other_product_id, visits_together,
  visits_together::DOUBLE * (SELECT COUNT(*) FROM (SELECT DISTINCT customer_id, order_date, received_at FROM lines))
    / (a.visits::DOUBLE * b.visits) AS lift
FROM pairs p JOIN singles a ON p.product_id = a.product_id JOIN singles b ON other_product_id = b.product_id
"""


def menu_sets(purchases: DataFrame, least_visits: int = 10, least_share: float = 1 / 50_000) -> DataFrame:
    """``products, visits_together, lift``: sets of three or more products that share many visits.

    A set counts in every visit that has all its products, whatever else was
    bought; it is listed if those are at least ``least_visits`` and the share
    ``least_share`` of all visits.  Visits and ``lift`` are as in
    :func:`bought_together`.

    Sets grow by one product at a time.  A set can only be frequent if all
    smaller ones in it are, so each basket only tries to join two frequent
    sets of its own that differ in their last product.  Every level is written
    before the next begins, and the baskets without a frequent set drop out.
    """
    baskets = stored(_baskets(purchases).withColumn("basket", F.monotonically_increasing_id()), "baskets")
    every = baskets.agg(F.sum("visits")).first()[0] or 0
    least = max(least_visits, math.ceil(every * least_share))
    singles = baskets.select(F.explode("products").alias("last"), "visits").groupBy("last").agg(F.sum("visits").alias("visits_with"))

    # A basket's frequent sets: those with equal beginnings (all but the last product) in one row.
    kept = dimension_join(
        baskets.select("basket", "visits", F.explode("products").alias("last")), singles.where(F.col("visits_with") >= least).select("last"), "last"
    )
    start = F.array().cast("array<bigint>")
    rows = kept.groupBy("basket", "visits").agg(F.array_sort(F.collect_list("last")).alias("lasts")).withColumn("start", start)
    found = None
    while True:
        longer = (
            rows.where(F.size("lasts") > 1)
            .select("basket", "visits", "start", "lasts", F.posexplode("lasts").alias("place", "next"))
            .select("basket", "visits", F.concat("start", F.array("next")).alias("start"), F.explode(F.slice("lasts", F.col("place") + 2, F.size("lasts"))).alias("last"))
        )
        frequent = stored(longer.groupBy("start", "last").agg(F.sum("visits").alias("visits_together")).where(F.col("visits_together") >= least), "sets")
        sets = frequent.select(F.concat("start", F.array("last")).alias("products"), "visits_together")
        larger = sets.where(F.size("products") > 2)
        found = larger if found is None else found.unionByName(larger)
        if frequent.isEmpty():
            break
        rows = stored(
            dimension_join(longer, frequent.select("start", "last"), ["start", "last"]).groupBy("basket", "visits", "start").agg(F.array_sort(F.collect_list("last")).alias("lasts")),
            "grown",
        )
    share = F.col("visits_with").cast("double") / every
    chance = found.select("products", F.explode("products").alias("last")).join(singles, "last").groupBy("products").agg(F.product(share).alias("chance"))
    return found.join(chance, "products").select("products", "visits_together", (F.col("visits_together") / every / F.col("chance")).alias("lift"))


#: Sets of three and four products; larger ones follow in the same way.
MENU_SETS_SQL = """
WITH lines AS (
  SELECT DISTINCT customer_id, order_date, received_at, product_id AS p FROM purchases
  WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND product_id IS NOT NULL
), visits AS (
  SELECT COUNT(*) AS n, GREATEST(10, CEIL(COUNT(*) / 50000)) AS least FROM (SELECT DISTINCT customer_id, order_date, received_at FROM lines)
), singles AS (SELECT p, COUNT(*) AS a FROM lines GROUP BY p),
threes AS (
  SELECT x.customer_id, x.order_date, x.received_at, x.p AS a, y.p AS b, z.p AS c
  FROM lines x JOIN lines y USING (customer_id, order_date, received_at) JOIN lines z USING (customer_id, order_date, received_at)
  WHERE x.p < y.p AND y.p < z.p
), sets AS (
  SELECT [a, b, c] AS products, COUNT(*) AS visits_together FROM threes GROUP BY ALL
  UNION ALL
  SELECT [a, b, c, d.p], COUNT(*) FROM threes JOIN lines d USING (customer_id, order_date, received_at) WHERE d.p > c GROUP BY ALL
)
SELECT products, visits_together,
  visits_together / n / (SELECT PRODUCT(a / n) FROM singles WHERE list_contains(products, p)) AS lift
FROM sets, visits WHERE visits_together >= least
"""


def recommendations(
    purchases: DataFrame, menu: DataFrame, cutoff: dt.date | str = "2023-09-30", length: int = 5
) -> DataFrame:
    """``customer_id, position, product_id``: for each customer, ``length`` menu products not bought by ``cutoff``.

    Products are ranked by how many customers have bought them, ties to the
    lowest id, and each customer gets the best ones new to them.  Everyone
    with a purchase of a menu product by the cutoff gets a list, shorter only
    where fewer products are left.

    A customer who has bought ``n`` products finds ``length`` new ones among
    the first ``n + length`` of the ranking, so only that part is compared.
    """
    day = F.lit(cutoff).cast("date")
    rows = purchases.where((F.col("order_date") <= day) & F.col("customer_id").isNotNull())
    ids = menu.select("product_id")
    bought = dimension_join(rows.select("customer_id", "product_id"), ids, "product_id").distinct()
    reach = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("customers"))
    place = F.struct((-F.coalesce("customers", F.lit(0))).alias("order"), "product_id")
    ranking = (
        ids.join(reach, "product_id", "left")
        .agg(F.array_sort(F.collect_list(place)).alias("places"))
        .select(F.col("places.product_id"))
        .scalar()
    )
    own = bought.groupBy("customer_id").agg(F.collect_list("product_id").alias("own"))
    new = F.slice(F.array_except(F.slice(ranking, F.lit(1), F.size("own") + length), F.col("own")), 1, length)
    return own.select("customer_id", F.posexplode(new).alias("position", "product_id")).select(
        "customer_id", (F.col("position") + 1).alias("position"), "product_id"
    )


PRODUCT_RECOMMENDATIONS_SQL = """
WITH bought AS (
  SELECT DISTINCT customer_id, product_id FROM purchases JOIN menu USING (product_id)
  WHERE order_date <= DATE '2023-09-30' AND customer_id IS NOT NULL
), ranking AS (
  SELECT m.product_id, COUNT(b.customer_id) AS customers
  FROM menu m LEFT JOIN bought b ON m.product_id = b.product_id GROUP BY m.product_id
), new AS (
  SELECT c.customer_id, r.product_id,
    ROW_NUMBER() OVER (PARTITION BY c.customer_id ORDER BY r.customers DESC, r.product_id) AS position
  FROM (SELECT DISTINCT customer_id FROM bought) c CROSS JOIN ranking r
  ANTI JOIN bought b ON c.customer_id = b.customer_id AND r.product_id = b.product_id
)
SELECT customer_id, CAST(position AS INTEGER) AS position, product_id FROM new WHERE position <= 5
"""
