"""Keeping the dimensions current: merge change feeds into ``menu`` and ``members``.

A merge is a full outer join of the current table with the latest change per
key, so every key of either side appears once.  Both merges are idempotent:
applying the same feed again picks the same latest change and leaves the
table as it is.  The upserts store a merged table as its next committed
version.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.versioned import read_current, write_version


def latest_enrolments(enrolments: DataFrame) -> DataFrame:
    """Per customer, the join date of its latest recorded event (ties: the earliest date)."""
    order = F.struct((-F.unix_micros("recorded_at")).alias("newest"), F.col("join_date").alias("date"))
    return enrolments.groupBy("customer_id").agg(F.min_by("join_date", order).alias("event_join_date"))


def merge_members(members: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Members with enrolment events applied: ``customer_id, join_date``.

    New customers are added, corrected join dates replace old ones, and
    customers without events keep their row (a null join date included).
    """
    merged = members.select("customer_id", "join_date").join(latest_enrolments(enrolments), "customer_id", "full_outer")
    has_event = F.col("event_join_date").isNotNull()
    return merged.select(
        "customer_id",
        F.when(has_event, F.col("event_join_date")).otherwise(F.col("join_date")).alias("join_date"),
    )


MEMBERS_UPSERT_SQL = """
WITH latest AS (
  SELECT customer_id, join_date FROM (
    SELECT customer_id, join_date,
      ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY recorded_at DESC, join_date ASC) AS rn
    FROM enrolments
  ) WHERE rn = 1
)
SELECT COALESCE(m.customer_id, l.customer_id) AS customer_id,
  CASE WHEN l.customer_id IS NOT NULL THEN l.join_date ELSE m.join_date END AS join_date
FROM members m FULL OUTER JOIN latest l ON m.customer_id = l.customer_id
"""


def latest_menu_updates(menu_updates: DataFrame) -> DataFrame:
    """Per product, the row of its latest update.

    Ties on the time go to the highest price, then the greatest name in
    code-point order, null lowest in both.
    """
    order = F.struct("updated_at", "price", "product_name")
    return menu_updates.groupBy("product_id").agg(
        F.max_by(F.struct("product_name", "price"), order).alias("update")
    )


def merge_menu(menu: DataFrame, menu_updates: DataFrame) -> DataFrame:
    """Menu with change rows applied: ``product_id, product_name, price``.

    An updated product takes name and price from its latest update, nulls
    included (a null withdraws the value); new products are added.
    """
    merged = menu.select("product_id", "product_name", "price").join(
        latest_menu_updates(menu_updates), "product_id", "full_outer"
    )
    has_update = F.col("update").isNotNull()
    return merged.select(
        "product_id",
        F.when(has_update, F.col("update.product_name")).otherwise(F.col("product_name")).alias("product_name"),
        F.when(has_update, F.col("update.price")).otherwise(F.col("price")).cast("decimal(10,2)").alias("price"),
    )


MENU_UPSERT_SQL = """
WITH latest AS (
  SELECT product_id, product_name, price FROM (
    SELECT product_id, product_name, price,
      ROW_NUMBER() OVER (PARTITION BY product_id
        ORDER BY updated_at DESC, price DESC NULLS LAST, product_name DESC NULLS LAST) AS rn
    FROM menu_updates
  ) WHERE rn = 1
)
SELECT COALESCE(m.product_id, l.product_id) AS product_id,
  CASE WHEN l.product_id IS NOT NULL THEN l.product_name ELSE m.product_name END AS product_name,
  CASE WHEN l.product_id IS NOT NULL THEN l.price ELSE m.price END AS price
FROM menu m FULL OUTER JOIN latest l ON m.product_id = l.product_id
"""


def upsert_table(
    spark: SparkSession, path: str, name: str, change: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Update the versioned table ``name`` at ``path`` to ``change(current)``.

    The merged rows become the table's next committed version; the previous
    version stays untouched, so the write never reads files it replaces and
    a failed write leaves the table as it was.  Returns the new version.
    """
    current = read_current(spark, path, name)
    write_version(spark, change(current), path)
    return read_current(spark, path, name)


def upsert_members(spark: SparkSession, members_path: str, enrolments: DataFrame) -> DataFrame:
    """Merge enrolment events into the versioned members table at ``members_path``."""
    return upsert_table(spark, members_path, "members", lambda current: merge_members(current, enrolments))


def upsert_menu(spark: SparkSession, menu_path: str, menu_updates: DataFrame) -> DataFrame:
    """Merge menu change rows into the versioned menu table at ``menu_path``."""
    return upsert_table(spark, menu_path, "menu", lambda current: merge_menu(current, menu_updates))
