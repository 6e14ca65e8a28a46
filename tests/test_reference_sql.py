"""Every analysis against its reference SQL, run by DuckDB on the same tables.

Results are compared as multisets (repeated rows must repeat), on a regular
table folder and on one seeded with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from tests.compare import assert_same_multiset, duck_columns, duck_rows, spark_rows
from tillroll import jobs
from tillroll.plans import (
    accounts,
    baskets,
    customers,
    engagement,
    lookups,
    membership,
    picks,
    points,
    prices,
    products,
    refresh,
    sequences,
)

CASES = {
    "customer_spend": (jobs.customer_spend, customers.CUSTOMER_SPEND_SQL),
    "customer_visit_days": (jobs.customer_visit_days, customers.CUSTOMER_VISIT_DAYS_SQL),
    "customer_items_and_spend": (jobs.customer_items_and_spend, customers.CUSTOMER_ITEMS_AND_SPEND_SQL),
    "customer_double_points": (jobs.customer_double_points, customers.CUSTOMER_DOUBLE_POINTS_SQL),
    "customer_visits": (jobs.customer_visits, customers.CUSTOMER_VISITS_SQL),
    "customer_product_counts": (jobs.customer_product_counts, customers.CUSTOMER_PRODUCT_COUNTS_SQL),
    "customer_product_rank": (jobs.customer_product_rank, customers.CUSTOMER_PRODUCT_RANK_SQL),
    "first_purchase": (jobs.first_purchase, picks.FIRST_PURCHASE_SQL),
    "first_purchase_all_ties": (jobs.first_purchase_all_ties, picks.FIRST_PURCHASE_ALL_TIES_SQL),
    "favorite_product": (jobs.favorite_product, picks.FAVORITE_PRODUCT_SQL),
    "favorite_product_all_ties": (jobs.favorite_product_all_ties, picks.FAVORITE_PRODUCT_ALL_TIES_SQL),
    "first_three_purchases": (jobs.first_three_purchases, picks.FIRST_THREE_PURCHASES_SQL),
    "product_purchase_counts": (jobs.product_purchase_counts, products.PRODUCT_PURCHASE_COUNTS_SQL),
    "product_days_sold": (jobs.product_days_sold, products.PRODUCT_DAYS_SOLD_SQL),
    "product_revenue": (jobs.product_revenue, products.PRODUCT_REVENUE_SQL),
    "daily_product_sales": (jobs.daily_product_sales, products.DAILY_PRODUCT_SALES_SQL),
    "unknown_product_purchases": (jobs.unknown_product_purchases, products.UNKNOWN_PRODUCT_PURCHASES_SQL),
    "top_products": (jobs.top_products, products.TOP_PRODUCTS_SQL),
    "best_seller_total": (jobs.best_seller_total, products.BEST_SELLER_TOTAL_SQL),
    "best_seller_by_customer": (jobs.best_seller_by_customer, products.BEST_SELLER_BY_CUSTOMER_SQL),
    "purchase_sequence": (jobs.purchase_sequence, sequences.PURCHASE_SEQUENCE_SQL),
    "purchase_sequence_newest_first": (
        jobs.purchase_sequence_newest_first,
        sequences.PURCHASE_SEQUENCE_NEWEST_FIRST_SQL,
    ),
    "product_purchase_sequence": (jobs.product_purchase_sequence, sequences.PRODUCT_PURCHASE_SEQUENCE_SQL),
    "purchase_day_rank": (jobs.purchase_day_rank, sequences.PURCHASE_DAY_RANK_SQL),
    "purchases_before_joining": (jobs.purchases_before_joining, membership.PURCHASES_BEFORE_JOINING_SQL),
    "purchases_after_joining": (jobs.purchases_after_joining, membership.PURCHASES_AFTER_JOINING_SQL),
    "welcome_window_purchases": (jobs.welcome_window_purchases, membership.WELCOME_WINDOW_PURCHASES_SQL),
    "nearest_purchases_after_joining": (
        jobs.nearest_purchases_after_joining,
        membership.NEAREST_PURCHASES_AFTER_JOINING_SQL,
    ),
    "nearest_purchase_before_joining": (
        jobs.nearest_purchase_before_joining,
        membership.NEAREST_PURCHASE_BEFORE_JOINING_SQL,
    ),
    "first_purchase_after_joining": (
        jobs.first_purchase_after_joining,
        membership.FIRST_PURCHASE_AFTER_JOINING_SQL,
    ),
    "first_purchase_from_joining": (jobs.first_purchase_from_joining, membership.FIRST_PURCHASE_FROM_JOINING_SQL),
    "last_purchase_before_joining": (
        jobs.last_purchase_before_joining,
        membership.LAST_PURCHASE_BEFORE_JOINING_SQL,
    ),
    "last_purchase_before_joining_all_ties": (
        jobs.last_purchase_before_joining_all_ties,
        membership.LAST_PURCHASE_BEFORE_JOINING_ALL_TIES_SQL,
    ),
    "spend_before_joining": (jobs.spend_before_joining, membership.SPEND_BEFORE_JOINING_SQL),
    "member_priced_purchases": (jobs.member_priced_purchases, membership.MEMBER_PRICED_PURCHASES_SQL),
    "member_before_after_summary": (jobs.member_before_after_summary, membership.MEMBER_BEFORE_AFTER_SUMMARY_SQL),
    "product_points": (jobs.product_points, points.PRODUCT_POINTS_SQL),
    "loyalty_points": (jobs.loyalty_points, points.LOYALTY_POINTS_SQL),
    "purchase_promo_points": (jobs.purchase_promo_points, points.PURCHASE_PROMO_POINTS_SQL),
    "welcome_window_points": (jobs.welcome_window_points, points.WELCOME_WINDOW_POINTS_SQL),
    "welcome_window_points_seven_days": (
        jobs.welcome_window_points_seven_days,
        points.WELCOME_WINDOW_POINTS_SEVEN_DAYS_SQL,
    ),
    "member_points_ledger": (jobs.member_points_ledger, points.MEMBER_POINTS_LEDGER_SQL),
    "points_balance_as_of": (jobs.points_balance_as_of, points.POINTS_BALANCE_AS_OF_SQL),
    "priced_purchases": (jobs.priced_purchases, lookups.PRICED_PURCHASES_SQL),
    "purchases_in_period": (jobs.purchases_in_period, lookups.PURCHASES_IN_PERIOD_SQL),
    "customer_recency": (jobs.customer_recency, engagement.CUSTOMER_RECENCY_SQL),
    "member_cohort_retention": (jobs.member_cohort_retention, engagement.MEMBER_COHORT_RETENTION_SQL),
    "menu_price_history": (jobs.menu_price_history, prices.MENU_PRICE_HISTORY_SQL),
    "monthly_sales_report": (jobs.monthly_sales_report, prices.MONTHLY_SALES_REPORT_SQL),
    "bought_together": (jobs.bought_together, baskets.BOUGHT_TOGETHER_SQL),
    "product_recommendations": (jobs.product_recommendations, baskets.PRODUCT_RECOMMENDATIONS_SQL),
    "monthly_sales_as_known": (jobs.monthly_sales_as_known, prices.MONTHLY_SALES_AS_KNOWN_SQL),
    "price_change_effect": (jobs.price_change_effect, prices.PRICE_CHANGE_EFFECT_SQL),
    "menu_sets": (jobs.menu_sets, baskets.MENU_SETS_SQL),
    "visit_streaks": (jobs.visit_streaks, engagement.VISIT_STREAKS_SQL),
    "loyalty_program_effect": (jobs.loyalty_program_effect, engagement.LOYALTY_PROGRAM_EFFECT_SQL),
    "probable_duplicate_accounts": (jobs.probable_duplicate_accounts, accounts.PROBABLE_DUPLICATES_SQL),
    "nightly_refresh": (jobs.nightly_refresh, refresh.NIGHTLY_REFRESH_SQL),
}


def check(spark, table_dir, con, name):
    job, sql = CASES[name]
    df = job(spark, table_dir)
    assert df.columns == duck_columns(con, sql)
    got = spark_rows(df)
    want = duck_rows(con, sql)
    assert got, f"{name} returned no rows"
    assert_same_multiset(got, want)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001_dir, duck_sf001, name):
    check(spark, sf001_dir, duck_sf001, name)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, name):
    check(spark, odd_dir, duck_odd, name)


@pytest.fixture()
def without_broadcast(spark):
    spark.conf.set("tillroll.maxBroadcastRows", "0")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("tillroll.maxBroadcastRows")
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("name", sorted(CASES))
def test_large_table_path_matches_reference_sql(spark, odd_dir, duck_odd, without_broadcast, name):
    """Every query with broadcasting off: shuffle joins, and the collapsed-bag join for members."""
    check(spark, odd_dir, duck_odd, name)
