"""Forecasts and recommendations against what customers did later; the nightly refresh run twice."""

from __future__ import annotations

from collections import Counter

import numpy as np

from tests import fixtures as fx
from tests.compare import spark_rows
from tillroll import jobs
from tillroll.plans import baskets, forecast


def test_forecast_explains_who_returns(spark, sf001_dir):
    found = jobs.customer_return_forecast(spark, sf001_dir).toPandas()
    assert found.customer_id.is_unique and len(found) > 1000
    assert found.return_probability.between(0, 1).all()
    share = found.returned.mean()
    error = np.mean((found.return_probability - found.returned) ** 2)
    assert error <= 0.8 * share * (1 - share)


def test_forecast_ignores_what_came_after_the_cutoff(spark):
    """Rows made up for the test: a later purchase changes ``returned`` only."""
    rows = [("A", "2023-01-05", 1), ("A", "2023-06-01", None), ("B", "2023-09-30", 1), (None, "2023-09-01", 1), ("C", None, 1)]
    later = [("A", "2023-12-31", 1), ("B", "2024-01-01", 1), ("D", "2023-10-01", 1)]
    before, after = (
        {r[0]: tuple(r[1:]) for r in forecast.return_forecast(fx.purchases_df(spark, x)).collect()} for x in (rows, rows + later)
    )
    assert {c: r[1] for c, r in before.items()} == {"A": False, "B": False}
    assert {c: r[1] for c, r in after.items()} == {"A": True, "B": False}
    assert {c: r[0] for c, r in before.items()} == {c: r[0] for c, r in after.items()}
    only_new = forecast.return_forecast(fx.purchases_df(spark, [("A", "2023-09-01", 1)])).collect()
    assert [tuple(r) for r in only_new] == [("A", 0.5, False)]


def test_recommendations_are_new_and_end_with_the_menu(spark):
    """Rows made up for the test."""
    rows = [("A", "2023-01-01", 1), ("B", "2023-01-01", 1), ("B", "2023-01-01", 3), ("B", "2023-01-01", 3), ("C", "2023-12-01", 2)]
    rows += [("D", "2023-01-01", i) for i in (1, 2, 3)] + [("E", "2023-01-01", 99), (None, "2023-01-01", 2)]
    found = baskets.recommendations(fx.purchases_df(spark, rows), fx.menu_df(spark)).collect()
    assert sorted(map(tuple, found)) == [("A", 1, 3), ("A", 2, 2), ("B", 1, 2)]


def test_second_refresh_with_the_same_feeds_changes_nothing(spark, small_dir, tmp_path):
    first, second = (Counter(spark_rows(jobs.nightly_refresh(spark, small_dir, str(tmp_path)))) for _ in range(2))
    assert first and first == second
