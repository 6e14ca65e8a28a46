"""Known results on the three-customer example and on the edge-case tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from tests import fixtures as fx
from tillroll.plans import customers, membership, picks, points, products, sequences


def bag(df):
    return Counter(tuple(_plain(v) for v in row) for row in df.collect())


def _plain(v):
    if isinstance(v, Decimal):
        return int(v) if v == int(v) else float(v)
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


@pytest.fixture(scope="module")
def example(spark):
    return fx.purchases_df(spark, fx.EXAMPLE_SALES), fx.members_df(spark, fx.EXAMPLE_MEMBERS), fx.menu_df(spark)


@pytest.fixture(scope="module")
def edge(spark):
    return fx.purchases_df(spark, fx.EDGE_SALES), fx.members_df(spark, fx.EDGE_MEMBERS), fx.menu_df(spark)


def test_example_answers(example):
    s, m, menu = example
    assert bag(customers.customer_spend(s, menu)) == Counter([("A", 76), ("B", 74), ("C", 36)])
    assert bag(customers.customer_visit_days(s)) == Counter([("A", 4), ("B", 6), ("C", 2)])
    assert bag(picks.first_purchase(s, menu)) == Counter([("A", "sushi"), ("B", "curry"), ("C", "ramen")])
    assert bag(products.best_seller_by_customer(s)) == Counter([("A", 3, 3), ("B", 3, 2), ("C", 3, 3)])
    assert bag(picks.favorite_product(s, menu)) == Counter([("A", "ramen"), ("B", "curry"), ("C", "ramen")])
    assert bag(membership.first_purchase_after_joining(s, m, menu)) == Counter([("A", "ramen"), ("B", "sushi")])
    assert bag(membership.last_purchase_before_joining(s, m, menu)) == Counter([("A", "sushi"), ("B", "sushi")])
    assert bag(membership.spend_before_joining(s, m, menu)) == Counter([("A", 2, 25), ("B", 3, 40)])
    assert bag(points.loyalty_points(s, menu)) == Counter([("A", 860), ("B", 940), ("C", 360)])
    assert bag(points.welcome_window_points(s, m, menu)) == Counter([("A", 1020), ("B", 440)])


def test_example_intermediate_results(example):
    s, m, menu = example
    assert bag(membership.purchases_before_joining(s, m)) == Counter(
        [("A", "2021-01-01", 1), ("A", "2021-01-01", 2), ("B", "2021-01-01", 2), ("B", "2021-01-02", 2), ("B", "2021-01-04", 1)]
    )
    assert bag(points.product_points(menu)) == Counter(
        [(1, "sushi", 10, 200), (2, "curry", 15, 150), (3, "ramen", 12, 120)]
    )
    window = membership.welcome_window_purchases(s, m)
    rows = [tuple(_plain(v) for v in r) for r in window.collect()]
    assert rows == sorted(rows, key=lambda r: (r[0], r[1]))
    assert Counter(rows) == Counter(
        [
            ("A", "2021-01-07", 2, "2021-01-07"),
            ("A", "2021-01-10", 3, "2021-01-07"),
            ("A", "2021-01-11", 3, "2021-01-07"),
            ("A", "2021-01-11", 3, "2021-01-07"),
            ("B", "2021-01-11", 1, "2021-01-09"),
            ("B", "2021-01-16", 3, "2021-01-09"),
        ]
    )
    seq = bag(sequences.purchase_sequence(s))
    expected = Counter()
    for customer in "ABC":
        mine = sorted((d, p) for c, d, p in fx.EXAMPLE_SALES if c == customer)
        for i, (d, p) in enumerate(mine, 1):
            expected[(customer, d, p, i)] += 1
    assert seq == expected
    promo = bag(points.purchase_promo_points(s, menu))
    assert sum(promo.values()) == 15
    assert {(r[3], r[5]) for r in promo} == {("sushi", 200), ("curry", 300), ("ramen", 240)}


def test_example_variants(example):
    s, m, menu = example
    assert bag(picks.first_purchase(s, menu, keep_ties=True)) == Counter(
        [("A", "sushi"), ("A", "curry"), ("B", "curry"), ("C", "ramen"), ("C", "ramen")]
    )
    assert bag(picks.favorite_product(s, menu, keep_ties=True)) == Counter(
        [("A", "ramen"), ("B", "sushi"), ("B", "curry"), ("B", "ramen"), ("C", "ramen")]
    )
    assert bag(membership.first_purchase_after_joining(s, m, menu, inclusive=True)) == Counter(
        [("A", "curry"), ("B", "sushi")]
    )
    assert bag(membership.last_purchase_before_joining(s, m, menu, keep_ties=True)) == Counter(
        [("A", "sushi"), ("A", "curry"), ("B", "sushi")]
    )
    assert bag(points.welcome_window_points(s, m, menu, last_day=6)) == Counter([("A", 1020), ("B", 200)])
    assert bag(products.best_seller_total(s, menu)) == Counter([(3, "ramen", 8)])
    assert bag(points.points_balance_as_of(s, m, menu, cutoff="2021-01-31")) == Counter([("A", 1370), ("B", 820)])


def test_edge_cases(edge):
    s, m, menu = edge
    assert bag(customers.customer_spend(s, menu)) == Counter([("D", 133), ("F", 22)])
    assert bag(customers.customer_visit_days(s)) == Counter([("D", 8), ("F", 3)])
    assert bag(picks.first_purchase(s, menu)) == Counter([("D", "curry")])
    assert bag(products.best_seller_by_customer(s)) == Counter([("D", 2, 5)])
    assert bag(picks.favorite_product(s, menu)) == Counter([("D", "curry")])
    assert bag(membership.first_purchase_after_joining(s, m, menu)) == Counter(
        [("D", "curry"), ("D", "ramen"), ("D", "ramen")]
    )
    assert bag(membership.last_purchase_before_joining(s, m, menu)) == Counter([("D", "curry"), ("F", "ramen")])
    assert bag(membership.spend_before_joining(s, m, menu)) == Counter([("D", 1, 15), ("F", 2, 22)])
    assert bag(points.loyalty_points(s, menu)) == Counter([("D", 1430), ("F", 320)])
    assert bag(points.welcome_window_points(s, m, menu)) == Counter([("D", 1580)])
    assert bag(products.best_seller_total(s, menu)) == Counter([(2, "curry", 5)])
    assert bag(points.points_balance_as_of(s, m, menu, cutoff="2021-01-31")) == Counter([("D", 1850), ("F", 320)])


def test_large_members_path_gives_the_same_answers(spark, example, edge):
    """With broadcasting disabled the members join goes through the collapsed bag and a shuffle."""
    spark.conf.set("tillroll.maxBroadcastRows", "0")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        s, m, menu = example
        assert bag(membership.spend_before_joining(s, m, menu)) == Counter([("A", 2, 25), ("B", 3, 40)])
        assert bag(points.welcome_window_points(s, m, menu)) == Counter([("A", 1020), ("B", 440)])
        assert bag(membership.purchases_before_joining(s, m)) == Counter(
            [("A", "2021-01-01", 1), ("A", "2021-01-01", 2), ("B", "2021-01-01", 2), ("B", "2021-01-02", 2), ("B", "2021-01-04", 1)]
        )
        s, m, menu = edge
        assert bag(membership.first_purchase_after_joining(s, m, menu)) == Counter(
            [("D", "curry"), ("D", "ramen"), ("D", "ramen")]
        )
        assert bag(points.points_balance_as_of(s, m, menu, cutoff="2021-01-31")) == Counter([("D", 1850), ("F", 320)])
    finally:
        spark.conf.unset("tillroll.maxBroadcastRows")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_empty_inputs(spark):
    s = fx.purchases_df(spark, [])
    m = fx.members_df(spark, [])
    menu = fx.menu_df(spark)
    assert customers.customer_spend(s, menu).count() == 0
    assert sequences.purchase_sequence(s).count() == 0
    assert membership.first_purchase_after_joining(s, m, menu).count() == 0
    assert products.best_seller_total(s, menu).count() == 0
