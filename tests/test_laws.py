"""Laws that tie the analyses together, checked on tables with nulls and repeated rows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillroll.plans import customers, membership, points, products
from tillroll.sources.tables import load_tables


@pytest.fixture(scope="module")
def t(spark, odd_dir):
    return load_tables(spark, odd_dir)


def as_dict(df):
    return {r[0]: r[1] for r in df.collect()}


def test_best_seller_breakdown_adds_up(t):
    total = products.best_seller_total(t.purchases, t.menu).collect()
    by_customer = products.best_seller_by_customer(t.purchases).agg(F.sum("purchase_count")).first()[0]
    top = products.top_products(t.purchases).first()
    assert by_customer == top["purchase_count"]
    if total:
        assert total[0]["product_id"] == top["product_id"]


def test_spend_laws(t):
    spend = as_dict(customers.customer_spend(t.purchases, t.menu))
    items = {r[0]: r[2] for r in customers.customer_items_and_spend(t.purchases, t.menu).collect()}
    assert spend == items
    no_bonus = as_dict(points.loyalty_points(t.purchases, t.menu, bonus=F.lit(False)))
    assert no_bonus == {c: None if v is None else 10 * v for c, v in spend.items()}


def test_double_points_equal_promo_points(t):
    promo = (
        points.purchase_promo_points(t.purchases, t.menu)
        .groupBy("customer_id")
        .agg(F.sum("points").cast("decimal(38,2)"))
    )
    assert as_dict(customers.customer_double_points(t.purchases, t.menu)) == as_dict(promo)


def test_visit_rows_match_visit_days(t):
    rows = Counter(r[0] for r in customers.customer_visits(t.purchases, t.menu).select("customer_id").collect())
    days = as_dict(customers.customer_visit_days(t.purchases))
    assert {c: n for c, n in days.items() if n} == dict(rows)


def test_daily_units_add_up_to_product_counts(t):
    daily = as_dict(products.daily_product_sales(t.purchases, t.menu).groupBy("product_id").agg(F.sum("units")))
    dated = t.purchases.where(F.col("order_date").isNotNull())
    counts = as_dict(products.product_purchase_counts(dated))
    assert daily == {p: c for p, c in counts.items() if p is not None}


def test_unknown_products_are_what_the_menu_join_drops(t):
    unknown = products.unknown_product_purchases(t.purchases, t.menu).agg(F.sum("purchase_count")).first()[0]
    known = t.purchases.join(t.menu.select("product_id"), "product_id").count()
    with_id = t.purchases.where(F.col("product_id").isNotNull()).count()
    assert unknown == with_id - known


def test_ledger_sums_to_balance(t):
    ledger = points.member_points_ledger(t.purchases, t.members, t.menu)
    summed = (
        ledger.where(F.col("order_date") <= F.lit("2023-01-31").cast("date"))
        .groupBy("customer_id")
        .agg(F.sum("points").cast("decimal(38,2)"))
    )
    assert as_dict(summed) == as_dict(points.points_balance_as_of(t.purchases, t.members, t.menu))


def test_before_join_day_after_cover_dated_member_purchases(t):
    before = membership.purchases_before_joining(t.purchases, t.members).count()
    after = membership.purchases_after_joining(t.purchases, t.members).count()
    summary = membership.member_before_after_summary(t.purchases, t.members, t.menu)
    members = t.members.where(F.col("join_date").isNotNull())
    joined = t.purchases.join(members, "customer_id")
    on_day = joined.where(F.col("order_date") == F.col("join_date")).count()
    assert before + on_day + after == joined.where(F.col("order_date").isNotNull()).count()
    for row in summary.collect():
        assert row["items_before"] + row["items_join_day"] + row["items_after"] > 0
