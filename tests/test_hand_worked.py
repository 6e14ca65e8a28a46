"""Results worked out by hand on a small log with null and unknown values, ties and repeats.

All rows are made up for the test.
"""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pytest

from tests import fixtures as fx
from tests.test_golden import bag
from tillroll.plans import customers, engagement, lookups, membership, picks, prices, products, scorecard, sequences

DAY, NEXT = "2023-01-05", "2023-02-01"
PURCHASES = [
    ("A", DAY, 1),
    ("A", DAY, 1),
    ("A", DAY, 2),
    ("A", NEXT, 4),
    ("A", None, 3),
    ("B", "2023-01-31", 99),
    ("B", "2023-02-10", None),
    (None, "2023-01-01", 2),
]


@pytest.fixture(scope="module")
def t(spark):
    """Purchases, menu (product 4 has neither name nor price) and members (B without a day, E without purchases)."""
    members = fx.members_df(spark, [("A", DAY), ("B", None), ("E", "2023-01-20")])
    return fx.purchases_df(spark, PURCHASES), fx.menu_df(spark, [*fx.MENU_ROWS, (4, None, None)]), members


def test_scorecard(t):
    assert bag(scorecard.build_scorecard(*t)) == Counter(
        [
            ("A", 47, 2, "ramen", "sushi", 670, DAY),
            ("B", None, 2, None, None, None, None),
            (None, 15, 1, "curry", "curry", 150, None),
        ]
    )


def test_products(t):
    purchases, menu, _ = t
    assert bag(products.product_revenue(purchases, menu)) == Counter([(1, 20), (2, 30), (3, 12), (4, None)])
    assert bag(products.product_days_sold(purchases)) == Counter([(1, 1), (2, 2), (3, 0), (4, 1), (99, 1), (None, 1)])


def test_products_of_each_customer(t):
    ranked = [
        ("A", 1, 2, DAY, 1),
        ("A", 3, 1, None, 2),
        ("A", 2, 1, DAY, 3),
        ("A", 4, 1, NEXT, 4),
        ("B", 99, 1, "2023-01-31", 1),
        ("B", None, 0, "2023-02-10", 2),
        (None, 2, 1, "2023-01-01", 1),
    ]
    assert bag(customers.customer_product_rank(t[0])) == Counter(ranked)
    assert bag(customers.customer_product_counts(t[0])) == Counter(r[:3] for r in ranked)


def test_histories(t):
    others = [("B", "2023-01-31", 99, 1), ("B", "2023-02-10", None, 2), (None, "2023-01-01", 2, 1)]
    assert bag(sequences.purchase_day_rank(t[0])) == Counter(
        [("A", None, 3, 1), ("A", DAY, 1, 2), ("A", DAY, 1, 2), ("A", DAY, 2, 2), ("A", NEXT, 4, 5), *others]
    )
    assert bag(picks.first_purchases(t[0])) == Counter([("A", None, 3, 1), ("A", DAY, 1, 2), ("A", DAY, 1, 3), *others])


def test_lookups(t):
    purchases, menu, members = t
    of_a = [
        ("A", DAY, 1, "sushi", 10),
        ("A", DAY, 1, "sushi", 10),
        ("A", DAY, 2, "curry", 15),
        ("A", NEXT, 4, None, None),
        ("A", None, 3, "ramen", 12),
    ]
    priced = lookups.priced_purchases(purchases, menu).drop("received_at")
    assert bag(priced) == Counter([*of_a, (None, "2023-01-01", 2, "curry", 15)])
    assert bag(membership.member_priced_purchases(purchases, members, menu)) == Counter((*r[:3], DAY, *r[3:]) for r in of_a)
    in_january = lookups.purchases_in_period(purchases, "2023-01-01", "2023-01-31").drop("received_at")
    assert bag(in_january) == Counter(r for r in PURCHASES if r[1] and r[1] < NEXT)


def test_engagement(t):
    purchases, menu, members = t
    assert bag(engagement.customer_recency(purchases, menu, as_of="2023-02-28", trailing_days=28)) == Counter(
        [("A", NEXT, 27, 1, 0), ("B", "2023-02-10", 18, 1, 0), (None, "2023-01-01", 58, 0, 0)]
    )
    retention = [tuple(r)[1:] for r in engagement.member_cohort_retention(purchases, members).collect()]
    assert sorted(retention) == [(0, 2, 1, 0.5), (1, 2, 1, 0.5)]


def test_price_history_and_monthly_sales(spark, t):
    purchases, menu, members = t
    changes = [
        (1, "sushi", Decimal("11.00"), "2023-01-05 00:00:00"),
        (1, "sushi", Decimal("9.00"), "2023-01-05 00:00:00"),
        (1, "renamed", Decimal("11.00"), "2023-01-09 08:00:00"),
        (2, "curry", None, "2023-01-05 00:00:01"),
        (99, "new", Decimal("7.00"), "2023-01-31 12:00:00"),
    ]
    updates = spark.createDataFrame(changes, "product_id long, product_name string, price decimal(10,2), at string")
    updates = updates.selectExpr("product_id", "product_name", "price", "timestamp(at) AS updated_at")
    history = prices.price_history(menu, updates).selectExpr("product_id", "price", "string(valid_from)", "string(valid_to)")
    assert bag(history) == Counter(
        [
            (1, 10, None, "2023-01-05 00:00:00"),
            (1, 11, "2023-01-05 00:00:00", None),
            (2, 15, None, "2023-01-05 00:00:01"),
            (2, None, "2023-01-05 00:00:01", None),
            (3, 12, None, None),
            (4, None, None, None),
            (99, 7, "2023-01-31 12:00:00", None),
        ]
    )
    # January: two of product 1 at 11, two of product 2 at 15, and product 99 before it had a price.
    assert bag(prices.monthly_sales(purchases, menu, updates, members)) == Counter(
        [("2023-01-01", 5, 1, 2, 52, 37), ("2023-02-01", 2, 2, 2, 0, 0)]
    )
