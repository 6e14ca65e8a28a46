"""Property tests of the custom operators against brute-force Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests import fixtures as fx
from tillroll.operators import sequence
from tillroll.operators.sequence import SortKey, number_rows
from tillroll.plans import customers, membership, points

customer = st.sampled_from(["A", "B", "a", " A", None])
day = st.one_of(st.none(), st.dates(dt.date(2021, 1, 1), dt.date(2021, 1, 12)))
product = st.one_of(st.none(), st.integers(1, 4))
sales = st.lists(st.tuples(customer, day, product), max_size=40)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def brute_sequence(rows, descending=False):
    def key(r):
        d, p = r[1], r[2]
        day_key = (d is not None, d) if not descending else (d is None, -(d.toordinal()) if d else 0)
        return (day_key, (p is not None, p))

    out = Counter()
    for c in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == c), key=key)
        for i, r in enumerate(mine, 1):
            out[(r[0], r[1], r[2], i)] += 1
    return out


def as_rows(spark, rows):
    stamp = dt.datetime(2021, 3, 1)
    return spark.createDataFrame([(c, d, p, stamp) for c, d, p in rows], fx.PURCHASES_SCHEMA)


@SETTINGS
@given(rows=sales)
def test_number_rows_matches_sorting(spark, rows):
    df = as_rows(spark, rows)
    got = number_rows(df, "customer_id", SortKey("order_date"), [SortKey("product_id")])
    assert Counter(tuple(r) for r in got.collect()) == brute_sequence(rows)
    newest = number_rows(df, "customer_id", SortKey("order_date", True, True), [SortKey("product_id")])
    assert Counter(tuple(r) for r in newest.collect()) == brute_sequence(rows, descending=True)


@SETTINGS
@given(rows=sales)
def test_splitting_only_large_groups_matches_sorting(spark, rows):
    df, keys = as_rows(spark, rows), [SortKey("product_id")]
    got = number_rows(df, "customer_id", SortKey("order_date"), keys, whole_up_to=6)
    assert Counter(tuple(r) for r in got.collect()) == brute_sequence(rows)
    newest = number_rows(df, "customer_id", SortKey("order_date", True, True), keys, whole_up_to=6)
    assert Counter(tuple(r) for r in newest.collect()) == brute_sequence(rows, descending=True)
    ranked = number_rows(df, "customer_id", SortKey("order_date"), keys, ties_share_rank=True, whole_up_to=6)
    first_of_day = {}
    for c, d, _, i in brute_sequence(rows):
        first_of_day[c, d] = min(i, first_of_day.get((c, d), i))
    assert Counter(tuple(r) for r in ranked.collect()) == Counter((*r, first_of_day[r[:2]]) for r in rows)


def test_the_list_of_groups_to_split_has_an_end_and_loses_no_rows(spark, monkeypatch):
    """Made-up purchases: four customers, one of them null, with three each; only two of these groups fit the list."""
    monkeypatch.setattr(sequence, "MOST_SPLIT_GROUPS", 2)
    rows = [(c, dt.date(2021, 1, d), 1) for c in ("A", "B", "C", None) for d in (1, 2, 2)]
    got = number_rows(as_rows(spark, rows), "customer_id", SortKey("order_date"), [SortKey("product_id")], whole_up_to=1)
    assert Counter(tuple(r) for r in got.collect()) == brute_sequence(rows)


@SETTINGS
@given(rows=sales)
def test_results_survive_repartitioning(spark, rows):
    menu = fx.menu_df(spark)
    df = as_rows(spark, rows)
    spread = df.repartition(7)
    assert Counter(customers.customer_spend(df, menu).collect()) == Counter(
        customers.customer_spend(spread, menu).collect()
    )


@SETTINGS
@given(rows=sales)
def test_before_join_day_and_after_cover_member_purchases(spark, rows):
    members = fx.members_df(spark, [("A", "2021-01-05"), ("B", "2021-01-08")])
    df = as_rows(spark, rows)
    before = membership.purchases_before_joining(df, members).count()
    after = membership.purchases_after_joining(df, members).count()
    on_day = sum(
        1 for c, d, _ in rows if (c, d) in {("A", dt.date(2021, 1, 5)), ("B", dt.date(2021, 1, 8))}
    )
    dated = sum(1 for c, d, _ in rows if c in ("A", "B") and d is not None)
    assert before + on_day + after == dated


@SETTINGS
@given(rows=sales)
def test_points_without_bonus_are_ten_times_spend(spark, rows):
    from pyspark.sql import functions as F

    menu = fx.menu_df(spark)
    df = as_rows(spark, rows)
    spend = {r[0]: r[1] for r in customers.customer_spend(df, menu).collect()}
    pts = {r[0]: r[1] for r in points.loyalty_points(df, menu, bonus=F.lit(False)).collect()}
    assert set(spend) == set(pts)
    assert all(pts[c] == 10 * spend[c] for c in spend)


# Made-up customer ids that share prefixes, differ in case and padding, and use non-ASCII letters.
tricky_customer = st.sampled_from(["A", "AB", "AB1", "Ab", " A", "é", "고객", "", None])


@SETTINGS
@given(rows=st.lists(st.tuples(tricky_customer, day, product), max_size=40))
def test_number_rows_split_by_prefix_matches_sorting(spark, rows):
    df = as_rows(spark, rows)
    got = number_rows(df, "product_id", SortKey("order_date"), [SortKey("customer_id")], split_prefix=1)
    expected = Counter()
    for p in {r[2] for r in rows}:
        mine = sorted(
            (r for r in rows if r[2] == p),
            key=lambda r: ((r[1] is not None, r[1]), (r[0] is not None, r[0] or "")),
        )
        for i, (c, d, _) in enumerate(mine, 1):
            expected[(p, d, c, i)] += 1
    assert Counter(tuple(r) for r in got.collect()) == expected


def test_only_busy_days_are_split_and_all_are_numbered_in_order(spark):
    """Made-up purchases: day 1 has 30 by customers of three prefixes and without one, days 2 and 3 have three each."""
    customers_of = {1: [None, "A1", "A2", "B1", "C1", "C1"] * 5, 2: ["B2", "A3", None], 3: ["A1", "C9", "B1"]}
    rows = [(c, dt.date(2021, 1, d), 7) for d, of_day in customers_of.items() for c in of_day]
    busy = {"split_prefix": 1, "split_above": 3}
    got = number_rows(as_rows(spark, rows), "product_id", SortKey("order_date"), [SortKey("customer_id")], **busy)
    ordered = sorted(rows, key=lambda r: (r[1], r[0] is not None, r[0] or ""))
    assert sorted(map(tuple, got.collect()), key=lambda r: r[3]) == [(7, d, c, i) for i, (c, d, _) in enumerate(ordered, 1)]


@SETTINGS
@given(rows=sales)
def test_earliest_per_group_matches_sorting(spark, rows):
    from tillroll.operators.ranking import earliest_per_group

    got = {r[0]: (r[1], r[2]) for r in earliest_per_group(as_rows(spark, rows), "customer_id", "order_date", "product_id").collect()}
    expected = {}
    for c in {r[0] for r in rows}:
        first = min((r for r in rows if r[0] == c), key=lambda r: ((r[1] is not None, r[1]), (r[2] is not None, r[2])))
        expected[c] = (first[1], first[2])
    assert got == expected


@SETTINGS
@given(rows=sales, first_day=st.sampled_from([None, 0, 1]), last_day=st.sampled_from([None, -1, 0, 6]))
def test_interval_and_asof_joins_match_brute_force(spark, rows, first_day, last_day):
    from pyspark.sql import functions as F

    from tillroll.operators.bag import expand
    from tillroll.operators.joins import asof_join, interval_join

    joins = {"A": dt.date(2021, 1, 5), "B": dt.date(2021, 1, 8)}
    anchors = fx.members_df(spark, [(c, d.isoformat()) for c, d in joins.items()])
    df = as_rows(spark, rows).select("customer_id", "order_date", "product_id")

    def inside(c, d):
        if c not in joins or d is None:
            return False
        offset = (d - joins[c]).days
        return (first_day is None or offset >= first_day) and (last_day is None or offset <= last_day)

    got = expand(interval_join(df, anchors, "customer_id", "order_date", "join_date", first_day, last_day))
    want = Counter((c, d, p) for c, d, p in rows if inside(c, d))
    assert Counter(tuple(r)[:3] for r in got.select("customer_id", "order_date", "product_id").collect()) == want

    nearest = expand(
        asof_join(df, anchors, "customer_id", "order_date", "join_date", "forward", keep_ties=True)
    ).select("customer_id", "order_date", "product_id")
    later = [(c, d, p) for c, d, p in rows if c in joins and d is not None and d > joins[c]]
    best = {c: min(d for cc, d, _ in later if cc == c) for c in {r[0] for r in later}}
    assert Counter(tuple(r) for r in nearest.collect()) == Counter(r for r in later if r[1] == best[r[0]])

    one = asof_join(
        df, anchors, "customer_id", "order_date", "join_date", "backward", tie_break=[F.col("product_id").asc_nulls_first()]
    ).collect()
    earlier = [(c, d, p) for c, d, p in rows if c in joins and d is not None and d < joins[c]]
    picks = {}
    for c in {r[0] for r in earlier}:
        mine = [r for r in earlier if r[0] == c]
        latest = max(d for _, d, _ in mine)
        picks[c] = min((r for r in mine if r[1] == latest), key=lambda r: (r[2] is not None, r[2]))
    assert {r["customer_id"]: (r["customer_id"], r["order_date"], r["product_id"]) for r in one} == picks
