"""One job per query: ``job(spark, table_dir) -> DataFrame``.

``table_dir`` holds the input tables as ``<name>.parquet``.  Each job binds
the tables it reads and returns the analysis as a lazy DataFrame; nothing is
collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import (
    accounts,
    baskets,
    customers,
    demand,
    engagement,
    forecast,
    ingest,
    lookups,
    membership,
    picks,
    points,
    prices,
    products,
    refresh,
    scorecard,
    sequences,
    visitors,
)
from tillroll.session import run_dir
from tillroll.sources.tables import load_tables


def customer_spend(spark: SparkSession, table_dir: str) -> DataFrame:
    """Total each customer spent on menu products: ``customer_id, total_amount_spent``."""
    t = load_tables(spark, table_dir)
    return customers.customer_spend(t.purchases, t.menu)


def customer_visit_days(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct purchase days per customer, unknown products included: ``customer_id, total_visit``."""
    return customers.customer_visit_days(load_tables(spark, table_dir).purchases)


def customer_items_and_spend(spark: SparkSession, table_dir: str) -> DataFrame:
    """Items bought and amount spent on menu products: ``customer_id, item_count, amount``."""
    t = load_tables(spark, table_dir)
    return customers.customer_items_and_spend(t.purchases, t.menu)


def customer_double_points(spark: SparkSession, table_dir: str) -> DataFrame:
    """Points at ``rate * multiplier`` per unit of price on every purchase: ``customer_id, points``."""
    t = load_tables(spark, table_dir)
    return customers.customer_double_points(t.purchases, t.menu)


def customer_visits(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per customer and purchase day: ``customer_id, order_date, items, spend``."""
    t = load_tables(spark, table_dir)
    return customers.customer_visits(t.purchases, t.menu)


def customer_product_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Purchases per customer and product id: ``customer_id, product_id, sales_count``."""
    return customers.customer_product_counts(load_tables(spark, table_dir).purchases)


def customer_product_rank(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each customer's products numbered by purchase count: adds ``first_date, sales_rank``."""
    return customers.customer_product_rank(load_tables(spark, table_dir).purchases)


def first_purchase(spark: SparkSession, table_dir: str) -> DataFrame:
    """Name of each customer's earliest product: ``customer_id, product_name``."""
    t = load_tables(spark, table_dir)
    return picks.first_purchase(t.purchases, t.menu)


def first_purchase_all_ties(spark: SparkSession, table_dir: str) -> DataFrame:
    """Name of each customer's earliest product: ``customer_id, product_name``. All ties kept."""
    t = load_tables(spark, table_dir)
    return picks.first_purchase(t.purchases, t.menu, keep_ties=True)


def favorite_product(spark: SparkSession, table_dir: str) -> DataFrame:
    """Name of the product each customer bought most: ``customer_id, product_name``."""
    t = load_tables(spark, table_dir)
    return picks.favorite_product(t.purchases, t.menu)


def favorite_product_all_ties(spark: SparkSession, table_dir: str) -> DataFrame:
    """Name of the product each customer bought most: ``customer_id, product_name``. All ties kept."""
    t = load_tables(spark, table_dir)
    return picks.favorite_product(t.purchases, t.menu, keep_ties=True)


def first_three_purchases(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each customer's first three purchases: ``customer_id, order_date, product_id, order_rank``."""
    return picks.first_purchases(load_tables(spark, table_dir).purchases, 3)


def product_purchase_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Purchases per product id, on the menu or not: ``product_id, purchase_count`` (null id: 0)."""
    return products.product_purchase_counts(load_tables(spark, table_dir).purchases)


def product_days_sold(spark: SparkSession, table_dir: str) -> DataFrame:
    """Exact number of distinct purchase days per product id: ``product_id, days_sold``."""
    return products.product_days_sold(load_tables(spark, table_dir).purchases)


def approx_product_days_sold(spark: SparkSession, table_dir: str) -> DataFrame:
    """Estimated distinct purchase days per product id (HyperLogLog++): ``product_id, approx_days_sold``."""
    return products.approx_product_days_sold(load_tables(spark, table_dir).purchases)


def product_revenue(spark: SparkSession, table_dir: str) -> DataFrame:
    """Revenue of each menu product over all its purchases: ``product_id, revenue``."""
    t = load_tables(spark, table_dir)
    return products.product_revenue(t.purchases, t.menu)


def daily_product_sales(spark: SparkSession, table_dir: str) -> DataFrame:
    """Units and revenue per day and product id: ``order_date, product_id, units, revenue``."""
    t = load_tables(spark, table_dir)
    return products.daily_product_sales(t.purchases, t.menu)


def unknown_product_purchases(spark: SparkSession, table_dir: str) -> DataFrame:
    """Product ids bought but missing from the menu: ``product_id, purchase_count, first_date, last_date``."""
    t = load_tables(spark, table_dir)
    return products.unknown_product_purchases(t.purchases, t.menu)


def top_products(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ten most purchased product ids, ties to the lowest id: ``product_id, purchase_count``."""
    return products.top_products(load_tables(spark, table_dir).purchases, 10)


def approx_top_products(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ten most purchased product ids with their counts: ``product_id, est_count``."""
    return products.approx_top_products(load_tables(spark, table_dir).purchases, 10)


def best_seller_total(spark: SparkSession, table_dir: str) -> DataFrame:
    """The best seller's ``product_id, product_name, purchase_count``; empty if it is not on the menu."""
    t = load_tables(spark, table_dir)
    return products.best_seller_total(t.purchases, t.menu)


def best_seller_by_customer(spark: SparkSession, table_dir: str) -> DataFrame:
    """How often each customer bought the overall best seller: ``customer_id, product_id, purchase_count``."""
    return products.best_seller_by_customer(load_tables(spark, table_dir).purchases)


def purchase_sequence(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each purchase's position in its customer's history, oldest first."""
    return sequences.purchase_sequence(load_tables(spark, table_dir).purchases)


def purchase_sequence_newest_first(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each purchase's position in its customer's history, newest first (null days last)."""
    return sequences.purchase_sequence_newest_first(load_tables(spark, table_dir).purchases)


def product_purchase_sequence(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each purchase's position among its product's purchases, by day then customer id."""
    return sequences.product_purchase_sequence(load_tables(spark, table_dir).purchases)


def purchase_day_rank(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rank of each purchase's day in its customer's history; same-day purchases share it."""
    return sequences.purchase_day_rank(load_tables(spark, table_dir).purchases)


def purchases_before_joining(spark: SparkSession, table_dir: str) -> DataFrame:
    """Members' purchases strictly before their join date: ``customer_id, order_date, product_id``."""
    t = load_tables(spark, table_dir)
    return membership.purchases_before_joining(t.purchases, t.members)


def purchases_after_joining(spark: SparkSession, table_dir: str) -> DataFrame:
    """Members' purchases strictly after their join date, with it: adds ``join_date``."""
    t = load_tables(spark, table_dir)
    return membership.purchases_after_joining(t.purchases, t.members)


def welcome_window_purchases(spark: SparkSession, table_dir: str) -> DataFrame:
    """Members' purchases from the join day through seven days later, sorted by customer and day."""
    t = load_tables(spark, table_dir)
    return membership.welcome_window_purchases(t.purchases, t.members, 7)


def nearest_purchases_after_joining(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each member's purchases on the earliest day strictly after joining, ties and repeats kept."""
    t = load_tables(spark, table_dir)
    return membership.nearest_purchases_after_joining(t.purchases, t.members)


def nearest_purchase_before_joining(spark: SparkSession, table_dir: str) -> DataFrame:
    """Exactly one purchase per member, the nearest strictly before joining: adds ``join_date``."""
    t = load_tables(spark, table_dir)
    return membership.nearest_purchase_before_joining(t.purchases, t.members)


def first_purchase_after_joining(spark: SparkSession, table_dir: str) -> DataFrame:
    """Names of everything bought on a member's first purchase day after joining."""
    t = load_tables(spark, table_dir)
    return membership.first_purchase_after_joining(t.purchases, t.members, t.menu)


def first_purchase_from_joining(spark: SparkSession, table_dir: str) -> DataFrame:
    """Names of everything bought on a member's first purchase day after joining. The join day counts."""
    t = load_tables(spark, table_dir)
    return membership.first_purchase_after_joining(t.purchases, t.members, t.menu, inclusive=True)


def last_purchase_before_joining(spark: SparkSession, table_dir: str) -> DataFrame:
    """Name of one product of a member's last purchase day before joining (lowest id)."""
    t = load_tables(spark, table_dir)
    return membership.last_purchase_before_joining(t.purchases, t.members, t.menu)


def last_purchase_before_joining_all_ties(spark: SparkSession, table_dir: str) -> DataFrame:
    """Names of every product of a member's last purchase day before joining."""
    t = load_tables(spark, table_dir)
    return membership.last_purchase_before_joining(t.purchases, t.members, t.menu, keep_ties=True)


def spend_before_joining(spark: SparkSession, table_dir: str) -> DataFrame:
    """Items and spend per member before joining: ``customer_id, item_count, total_sale_before_membership``."""
    t = load_tables(spark, table_dir)
    return membership.spend_before_joining(t.purchases, t.members, t.menu)


def member_priced_purchases(spark: SparkSession, table_dir: str) -> DataFrame:
    """Members' purchases with join date, product name and price; no date test, so null days stay."""
    t = load_tables(spark, table_dir)
    return membership.member_priced_purchases(t.purchases, t.members, t.menu)


def member_before_after_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per member, items and spend before joining, on the join day and after it."""
    t = load_tables(spark, table_dir)
    return membership.member_before_after_summary(t.purchases, t.members, t.menu)


def product_points(spark: SparkSession, table_dir: str) -> DataFrame:
    """Points per unit of each menu product: ``product_id, product_name, price, points``."""
    return points.product_points(load_tables(spark, table_dir).menu)


def loyalty_points(spark: SparkSession, table_dir: str) -> DataFrame:
    """Points of every customer (member or not) on all purchases: ``customer_id, total_points``."""
    t = load_tables(spark, table_dir)
    return points.loyalty_points(t.purchases, t.menu)


def purchase_promo_points(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every purchase on the menu valued at the doubled rate, whoever bought it and whenever."""
    t = load_tables(spark, table_dir)
    return points.purchase_promo_points(t.purchases, t.menu)


def welcome_window_points(spark: SparkSession, table_dir: str) -> DataFrame:
    """Doubled points per member on purchases from the join day through seven days later."""
    t = load_tables(spark, table_dir)
    return points.welcome_window_points(t.purchases, t.members, t.menu, last_day=7)


def welcome_window_points_seven_days(spark: SparkSession, table_dir: str) -> DataFrame:
    """Doubled points per member on purchases from the join day through six days later."""
    t = load_tables(spark, table_dir)
    return points.welcome_window_points(t.purchases, t.members, t.menu, last_day=6)


def member_points_ledger(spark: SparkSession, table_dir: str) -> DataFrame:
    """Points each dated member purchase earns under the welcome-week and product bonuses."""
    t = load_tables(spark, table_dir)
    return points.member_points_ledger(t.purchases, t.members, t.menu)


def points_balance_as_of(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each member's points on purchases through 2023-01-31: ``customer_id, points``."""
    t = load_tables(spark, table_dir)
    return points.points_balance_as_of(t.purchases, t.members, t.menu, cutoff="2023-01-31")


def priced_purchases(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each purchase of a menu product with its name and price."""
    t = load_tables(spark, table_dir)
    return lookups.priced_purchases(t.purchases, t.menu)


def purchases_in_period(spark: SparkSession, table_dir: str) -> DataFrame:
    """Purchases dated in January 2023, both ends inclusive; the range reaches the Parquet scan."""
    return lookups.purchases_in_period(load_tables(spark, table_dir).purchases, "2023-01-01", "2023-01-31")


def customer_scorecard(spark: SparkSession, table_dir: str, output_path: str | None = None) -> DataFrame:
    """Build the customer scorecard, write it as a table and return the written table.

    The table goes to ``output_path``, by default a new folder under the
    session's shared checkpoint folder.
    """
    t = load_tables(spark, table_dir)
    path = output_path or run_dir(spark, "scorecard")
    scorecard.write_scorecard(scorecard.build_scorecard(t.purchases, t.menu, t.members), path)
    return spark.read.parquet(path)


def _ingest(spark: SparkSession, table_dir: str, root: str | None) -> tuple[DataFrame, DataFrame]:
    folder = root or run_dir(spark, "ingest")
    ingest.ingest_uploads(spark, load_tables(spark, table_dir).purchase_uploads, folder)
    return ingest.ingest_result(spark, folder)


def purchase_ingest(spark: SparkSession, table_dir: str, root: str | None = None) -> DataFrame:
    """Ingest all raw upload lines as one batch; returns the accepted lines.

    Accepted purchases, accepted lines and the quarantine are written under
    ``root``, by default a new folder under the shared checkpoint folder.
    """
    return _ingest(spark, table_dir, root)[0]


def purchase_quarantine(spark: SparkSession, table_dir: str, root: str | None = None) -> DataFrame:
    """Ingest all raw upload lines as one batch; returns the quarantined lines."""
    return _ingest(spark, table_dir, root)[1]


def customer_recency(spark: SparkSession, table_dir: str) -> DataFrame:
    """Recency, frequency and spend per customer as of 2023-12-31 (trailing 90 days)."""
    t = load_tables(spark, table_dir)
    return engagement.customer_recency(t.purchases, t.menu, as_of="2023-12-31", trailing_days=90)


def member_cohort_retention(spark: SparkSession, table_dir: str) -> DataFrame:
    """Share of each enrolment month's members who bought in each later month."""
    t = load_tables(spark, table_dir)
    return engagement.member_cohort_retention(t.purchases, t.members)


def menu_price_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every price each product has had and when it was valid."""
    t = load_tables(spark, table_dir)
    return prices.price_history(t.menu, t.menu_updates)


def monthly_sales_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Units, customers and revenue per month at the prices of the day, with the members' part."""
    t = load_tables(spark, table_dir)
    return prices.monthly_sales(t.purchases, t.menu, t.menu_updates, t.members)


def bought_together(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pairs of products bought in the same visit, how often, and how much more often than by chance."""
    return baskets.bought_together(load_tables(spark, table_dir).purchases)


def product_recommendations(spark: SparkSession, table_dir: str) -> DataFrame:
    """Five menu products for each customer that they had not bought by 2023-09-30."""
    t = load_tables(spark, table_dir)
    return baskets.recommendations(t.purchases, t.menu, cutoff="2023-09-30", length=5)


def customer_return_forecast(spark: SparkSession, table_dir: str) -> DataFrame:
    """How likely each customer is to buy again within 92 days of 2023-09-30, and whether they did."""
    return forecast.return_forecast(load_tables(spark, table_dir).purchases, cutoff="2023-09-30", horizon=92)


def nightly_refresh(spark: SparkSession, table_dir: str, root: str | None = None) -> DataFrame:
    """Apply all waiting uploads, menu changes and enrolments, then renew and return the scorecard.

    The kept tables are under ``root``, by default a new folder under the
    shared checkpoint folder.
    """
    return refresh.refresh(spark, load_tables(spark, table_dir), root or run_dir(spark, "refresh"))


def monthly_sales_as_known(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each month's units and revenue as they stood at the end of that and every later month."""
    t = load_tables(spark, table_dir)
    return prices.monthly_sales_as_known(t.purchases, t.menu, t.menu_updates)


def price_change_effect(spark: SparkSession, table_dir: str) -> DataFrame:
    """Units sold in the four weeks before and after each price change, against unchanged products."""
    t = load_tables(spark, table_dir)
    return prices.price_change_effect(t.purchases, t.menu, t.menu_updates, days=28)


def menu_sets(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sets of three or more products often bought in one visit, and how much more often than by chance."""
    return baskets.menu_sets(load_tables(spark, table_dir).purchases)


def visit_streaks(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each customer's longest run of weeks with a visit in every week."""
    return engagement.visit_streaks(load_tables(spark, table_dir).purchases)


def loyalty_program_effect(spark: SparkSession, table_dir: str) -> DataFrame:
    """What each month's new members spent in the quarters before and after, against other customers."""
    t = load_tables(spark, table_dir)
    return engagement.loyalty_program_effect(t.purchases, t.members, t.menu, months=3)


def probable_duplicate_accounts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Customer ids that look like another account typed differently, with that account."""
    t = load_tables(spark, table_dir)
    return accounts.probable_duplicates(t.purchases, t.members)


def customer_segments(spark: SparkSession, table_dir: str) -> DataFrame:
    """All customers in five groups of similar recency, frequency and spend on 2023-12-31."""
    t = load_tables(spark, table_dir)
    return accounts.customer_segments(t.purchases, t.menu, as_of="2023-12-31", segments=5)


def product_demand_forecast(spark: SparkSession, table_dir: str) -> DataFrame:
    """Units of each menu product expected on the 14 days after 2023-12-17, and those sold."""
    t = load_tables(spark, table_dir)
    return demand.demand_forecast(t.purchases, t.menu, cutoff="2023-12-17", horizon=14)


def unique_customers_any_period(spark: SparkSession, table_dir: str, path: str | None = None) -> DataFrame:
    """About how many different customers came between any two months, from stored summaries of each day.

    The summaries go to ``path``, by default a new folder under the shared
    checkpoint folder; ``visitors.visitors_between`` answers other periods from them.
    """
    folder = path or run_dir(spark, "visitors")
    visitors.write_daily_visitors(load_tables(spark, table_dir).purchases, folder)
    return visitors.visitors_by_period(spark, folder)
