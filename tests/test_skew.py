"""A log where one account holds a third of all rows, with broadcasting off.

The rows are made up for the test: one hot account (a member) buys a few
products on a few days, many times over, next to many light customers.
"""

from __future__ import annotations

import datetime as dt
import os
import random
import re
import tempfile
from decimal import Decimal

import duckdb
import pytest

from tests.compare import assert_same_multiset, duck_rows, spark_rows
from tillroll import jobs
from tillroll.operators import bag
from tillroll.plans import customers, membership, picks, points, sequences
from tillroll.sources.tables import MEMBERS_SCHEMA, MENU_SCHEMA, PURCHASES_SCHEMA

CHECKS = {
    "purchase_sequence": sequences.PURCHASE_SEQUENCE_SQL,
    "purchase_sequence_newest_first": sequences.PURCHASE_SEQUENCE_NEWEST_FIRST_SQL,
    "product_purchase_sequence": sequences.PRODUCT_PURCHASE_SEQUENCE_SQL,
    "purchase_day_rank": sequences.PURCHASE_DAY_RANK_SQL,
    "spend_before_joining": membership.SPEND_BEFORE_JOINING_SQL,
    "nearest_purchases_after_joining": membership.NEAREST_PURCHASES_AFTER_JOINING_SQL,
    "first_purchase_after_joining": membership.FIRST_PURCHASE_AFTER_JOINING_SQL,
    "last_purchase_before_joining_all_ties": membership.LAST_PURCHASE_BEFORE_JOINING_ALL_TIES_SQL,
    "first_purchase_all_ties": picks.FIRST_PURCHASE_ALL_TIES_SQL,
    "member_priced_purchases": membership.MEMBER_PRICED_PURCHASES_SQL,
    "welcome_window_points": points.WELCOME_WINDOW_POINTS_SQL,
}


@pytest.fixture(scope="module")
def skewed_dir(spark):
    rng = random.Random(7)
    start = dt.date(2022, 1, 1)
    stamp = dt.datetime(2022, 6, 1)
    rows = [("C0000000001", start + dt.timedelta(days=rng.randrange(5)), rng.randrange(1, 4), stamp) for _ in range(10_000)]
    rows += [("C0000000001", None, rng.randrange(1, 4), stamp) for _ in range(3_000)]
    for _ in range(20_000):
        customer = f"C{rng.randrange(2, 3000):010d}"
        rows.append((customer, start + dt.timedelta(days=rng.randrange(60)), rng.randrange(1, 13), stamp))
    members = [("C0000000001", start + dt.timedelta(days=2))]
    members += [(f"C{i:010d}", start + dt.timedelta(days=i % 50)) for i in range(2, 3000, 3)]
    menu = [(p, f"dish {p}", Decimal(p) + Decimal("0.50")) for p in range(1, 12)]
    folder = tempfile.mkdtemp(prefix="skewed-")
    spark.createDataFrame(rows, PURCHASES_SCHEMA).repartition(6).write.parquet(os.path.join(folder, "purchases.parquet"))
    spark.createDataFrame(members, MEMBERS_SCHEMA).write.parquet(os.path.join(folder, "members.parquet"))
    spark.createDataFrame(menu, MENU_SCHEMA).write.parquet(os.path.join(folder, "menu.parquet"))
    return folder


@pytest.fixture()
def no_broadcast(spark):
    spark.conf.set("tillroll.maxBroadcastRows", "0")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("tillroll.maxBroadcastRows")
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("name", sorted(CHECKS))
def test_hot_account_results_match_reference_sql(spark, skewed_dir, no_broadcast, monkeypatch, name):
    monkeypatch.setattr(sequences, "BUSY_ACCOUNT", 5_000)  # the hot account is split, the others are not
    con = duckdb_views(skewed_dir)
    got = spark_rows(getattr(jobs, name)(spark, skewed_dir))
    assert got
    assert_same_multiset(got, duck_rows(con, CHECKS[name]))


@pytest.mark.parametrize("name", ["first_purchase_all_ties", "nearest_purchases_after_joining"])
def test_equal_purchases_are_counted_before_the_ranking_shuffle(spark, skewed_dir, name):
    plan = getattr(jobs, name)(spark, skewed_dir)._jdf.queryExecution().sparkPlan().toString()
    assert 0 < plan.index("WindowGroupLimit") < plan.index("HashAggregate")


@pytest.mark.parametrize("name", ["favorite_product_all_ties", "favorite_product", "customer_product_rank"])
def test_products_of_a_large_table_are_counted_and_ranked_in_tasks_of_bounded_size(spark, skewed_dir, monkeypatch, name):
    monkeypatch.setattr(bag.tasks_for, "__defaults__", (1_000,))
    found = getattr(jobs, name)(spark, skewed_dir)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"hashpartitioning\(customer_id#\d+, (?:product_id#\d+L, )?33\)", plan)) >= 2
    sql = {"favorite_product_all_ties": picks.FAVORITE_PRODUCT_ALL_TIES_SQL, "favorite_product": picks.FAVORITE_PRODUCT_SQL}
    assert_same_multiset(spark_rows(found), duck_rows(duckdb_views(skewed_dir), sql.get(name, customers.CUSTOMER_PRODUCT_RANK_SQL)))


def duckdb_views(folder):
    """DuckDB views over the three tables written by Spark as Parquet folders."""
    con = duckdb.connect()
    for name in ("purchases", "members", "menu"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name + '.parquet')}/*.parquet')")
    return con
