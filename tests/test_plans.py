"""Physical plans: no nested loops or Python in the hot path, limits and filters pushed down."""

from __future__ import annotations

import contextlib
import io

import pytest

from tillroll import jobs

BATCH_JOBS = [
    name
    for name in dir(jobs)
    if not name.startswith("_")
    and callable(getattr(jobs, name))
    and getattr(jobs, name).__module__ == jobs.__name__
    and name not in {"customer_scorecard", "purchase_ingest", "purchase_quarantine", "nightly_refresh"}
]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_nested_loop_or_python(spark, sf001_dir, name):
    text = plan_text(getattr(jobs, name)(spark, sf001_dir))
    for node in FORBIDDEN:
        assert node not in text, f"{name} plans {node}"


@pytest.mark.parametrize(
    "name",
    ["first_purchase_all_ties", "first_three_purchases", "nearest_purchases_after_joining", "nearest_purchase_before_joining"],
)
def test_top_n_is_limited_before_the_shuffle(spark, sf001_dir, name):
    text = plan_text(getattr(jobs, name)(spark, sf001_dir))
    assert "WindowGroupLimit" in text
    assert "Partial" in text


def test_period_filter_reaches_the_scan(spark, sf001_dir):
    text = plan_text(jobs.purchases_in_period(spark, sf001_dir))
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date,2023-01-01)" in text


def test_cutoff_reaches_the_scan_and_columns_are_pruned(spark, sf001_dir):
    text = plan_text(jobs.points_balance_as_of(spark, sf001_dir))
    assert "LessThanOrEqual(order_date,2023-01-31)" in text
    assert "received_at" not in text


def test_menu_is_broadcast_after_its_size_check(spark, sf001_dir):
    text = plan_text(jobs.customer_spend(spark, sf001_dir))
    assert "BroadcastHashJoin" in text
    assert "ReadSchema: struct<customer_id:string,product_id:bigint>" in text


def test_sequences_shuffle_purchases_by_customer_and_day(spark, sf001_dir):
    text = plan_text(jobs.purchase_sequence(spark, sf001_dir))
    assert "hashpartitioning(_g_null" in text
    assert "_b_value" in text
    assert "partial_count" in text


@pytest.mark.parametrize("name", ["purchase_day_rank", "purchase_sequence", "purchase_sequence_newest_first"])
def test_purchases_are_shuffled_once_when_no_account_is_large(spark, sf001_dir, name):
    df = getattr(jobs, name)(spark, sf001_dir)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    assert final.count("Exchange hashpartitioning(customer_id#") == final.count("Exchange ") == 1


def test_earliest_purchase_is_hash_aggregated_without_sorting(spark, sf001_dir):
    text = plan_text(jobs.first_purchase(spark, sf001_dir))
    assert "HashAggregate" in text
    assert "Window" not in text and "SortAggregate" not in text


def test_large_members_path_collapses_before_the_customer_shuffle(spark, sf001_dir):
    spark.conf.set("tillroll.maxBroadcastRows", "0")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(jobs.spend_before_joining(spark, sf001_dir))
    finally:
        spark.conf.unset("tillroll.maxBroadcastRows")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in text and "BroadcastHashJoin" not in text
    collapse = text.index("partial_count")
    shuffle_by_customer = [i for i in range(len(text)) if text.startswith("hashpartitioning(customer_id", i)]
    assert any(i > collapse for i in shuffle_by_customer)


NEEDS_RECEIVED_AT = {"priced_purchases", "purchases_in_period", "bought_together"}


@pytest.mark.parametrize("name", ["customer_spend", "loyalty_points", "daily_product_sales", "spend_before_joining"])
def test_hot_path_is_whole_stage_generated(spark, sf001_dir, name):
    df = getattr(jobs, name)(spark, sf001_dir)
    df.collect()
    text = plan_text(df)
    assert "isFinalPlan=true" in text
    assert "[codegen id" in text
