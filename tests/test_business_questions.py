"""Analyses without one exact answer against held-out days and exact counts, and odd rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from tests import fixtures as fx
from tests.compare import duck_rows
from tillroll import jobs
from tillroll.plans import accounts, baskets, demand, engagement, visitors
from tillroll.sources.tables import PURCHASES_SCHEMA
from tillroll.streaming import bursts


def test_forecast_beats_the_same_day_two_weeks_earlier(spark, sf001_dir, duck_sf001):
    found = jobs.product_demand_forecast(spark, sf001_dir).toPandas()
    sold = dict(((p, d), n) for p, d, n in duck_rows(duck_sf001, "SELECT product_id, order_date, COUNT(*) FROM purchases GROUP BY ALL"))
    menu = [p for (p,) in duck_rows(duck_sf001, "SELECT product_id FROM menu")]
    days = [dt.date(2023, 12, 18) + dt.timedelta(n) for n in range(14)]
    assert {(p, d): n for p, d, n in zip(found.product_id, found.day, found.actual_units)} == {(p, d): sold.get((p, d), 0) for p in menu for d in days}
    before = np.array([sold.get((p, d - dt.timedelta(14)), 0) for p, d in zip(found.product_id, found.day)])
    assert found.actual_units.sum() >= 1000 and (found.expected_units >= 0).all()
    assert ((found.expected_units - found.actual_units) ** 2).sum() <= 0.75 * ((before - found.actual_units) ** 2).sum()


def test_forecast_learns_nothing_from_later_days(spark):
    rows = [("A", "2023-12-10", 1), (None, "2023-12-17", 1), ("A", "2023-12-17", 99), ("A", None, 1)]
    first, second = (
        {(r.product_id, r.day): (r.expected_units, r.actual_units) for r in demand.demand_forecast(fx.purchases_df(spark, x), fx.menu_df(spark)).collect()}
        for x in (rows, [*rows, ("B", "2023-12-18", 2)])
    )
    assert len(first) == 3 * 14 and {k: v[0] for k, v in first.items()} == {k: v[0] for k, v in second.items()}
    assert second[2, dt.date(2023, 12, 18)] == (0.0, 1)
    assert demand.demand_forecast(fx.purchases_df(spark, []), fx.menu_df(spark)).where("expected_units = 0").count() == 3 * 14


def test_stored_summaries_answer_any_period(spark, sf001_dir, duck_sf001, tmp_path):
    path = str(tmp_path / "days")
    found = {tuple(r[:2]): r[2] for r in jobs.unique_customers_any_period(spark, sf001_dir, path).collect()}
    exact = {(a, b): n for a, b, n in duck_rows(duck_sf001, visitors.CUSTOMERS_BY_PERIOD_SQL)}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - n) <= 0.05 * n for k, n in exact.items())
    sql = "SELECT COUNT(DISTINCT customer_id) FROM purchases WHERE order_date BETWEEN DATE '2022-02-10' AND DATE '2022-03-05'"
    assert visitors.visitors_between(spark, path, "2022-02-10", "2022-03-05") == pytest.approx(duck_rows(duck_sf001, sql)[0][0], rel=0.05)
    assert visitors.visitors_between(spark, path, "1999-01-01", "1999-02-01") == 0


def test_segments_are_nearly_as_tight_as_possible(spark, sf001_dir):
    found = jobs.customer_segments(spark, sf001_dir).toPandas()
    assert found.customer_id.is_unique and set(found.segment) == {1, 2, 3, 4, 5}
    measures = found[["days_since_visit", "visit_days", "spend"]].astype(float)
    assert found.groupby(["days_since_visit", "visit_days", "spend"]).segment.nunique().max() == 1
    points = np.log1p(measures.to_numpy())
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def cost(groups):
        return sum(((points[groups == g] - points[groups == g].mean(axis=0)) ** 2).sum() for g in np.unique(groups))

    best, rng = np.inf, np.random.default_rng(0)
    for _ in range(20):
        centres = points[rng.choice(len(points), 5, replace=False)]
        for _ in range(60):
            groups = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.array([points[groups == g].mean(axis=0) if (groups == g).any() else points[rng.integers(len(points))] for g in range(5)])
        best = min(best, cost(groups))
    assert cost(found.segment.to_numpy()) <= 1.1 * best


def test_segments_of_few_or_no_customers(spark):
    rows = [("A", "2023-01-05", 1), ("B", "2023-01-05", 1), (None, "2023-01-05", 1), ("C", None, 1), ("D", "2024-01-01", 1)]
    found = accounts.customer_segments(fx.purchases_df(spark, rows), fx.menu_df(spark)).collect()
    assert {r.customer_id for r in found} == {"A", "B"} and len({r.segment for r in found}) == 1
    assert accounts.customer_segments(fx.purchases_df(spark, []), fx.menu_df(spark)).count() == 0


def test_streaks_run_over_the_turn_of_the_year(spark):
    days = ["2020-12-28", "2021-01-10", "2021-01-11", "2021-02-01", "2021-02-08", "2021-02-15", "2021-02-15"]
    found = engagement.visit_streaks(fx.purchases_df(spark, [("A", d, None) for d in days] + [("B", "2021-05-02", 1), (None, "2021-01-01", 1), ("C", None, 1)]))
    assert {tuple(r) for r in found.collect()} == {("A", 3, dt.date(2020, 12, 28)), ("B", 1, dt.date(2021, 4, 26))}


def test_duplicates_belong_to_the_member_then_the_busier_account(spark):
    counts = {"C1": 2, " c1": 5, "c 1 ": 1, "x": 1, "X": 1, "y": 1, "Y ": 3, "Ä": 1, "ä": 2, " \t": 4, "alone": 1, None: 3}
    rows = [(c, "2021-01-01", 1) for c, n in counts.items() for _ in range(n)]
    found = accounts.probable_duplicates(fx.purchases_df(spark, rows), fx.members_df(spark, [("C1", None), ("Z", None)]))
    assert {tuple(r) for r in found.collect()} == {
        (" c1", "C1", 5, 2, True),
        ("c 1 ", "C1", 1, 2, True),
        ("x", "X", 1, 1, False),
        ("y", "Y ", 1, 3, False),
        ("Ä", "ä", 1, 2, False),
    }


def test_menu_sets_of_any_size(spark):
    rng = random.Random(6)
    visits = [sorted(rng.sample(range(1, 9), rng.randint(1, 7))) for _ in range(150)]
    stamp = dt.datetime(2021, 3, 1)
    rows = [(f"c{i}", stamp.date(), p, stamp) for i, v in enumerate(visits) for p in [*v, v[0]]]
    found = {tuple(r.products): (r.visits_together, r.lift) for r in baskets.menu_sets(spark.createDataFrame(rows, PURCHASES_SCHEMA)).collect()}
    shares = {p: sum(p in v for v in visits) / 150 for p in range(1, 9)}
    wanted = {}
    for mask in range(1 << 8):
        chosen = [p for p in range(1, 9) if mask >> (p - 1) & 1]
        together = sum(set(chosen) <= set(v) for v in visits)
        if len(chosen) > 2 and together >= 10:
            wanted[tuple(chosen)] = (together, pytest.approx(together / 150 / np.prod([shares[p] for p in chosen])))
    assert max(map(len, wanted)) >= 5 and found == wanted
    assert baskets.menu_sets(spark.createDataFrame([], PURCHASES_SCHEMA)).count() == 0


def test_bursts_do_not_depend_on_how_purchases_are_delivered():
    """One account with purchases on some days, often several at one time, against a plain count."""
    rng = random.Random(7)
    times = sorted(rng.choice(range(0, 9 * bursts.DAY, bursts.HOUR // 3)) for _ in range(260))
    wanted = {}
    for t in sorted(set(times)):
        day = t // bursts.DAY
        n = sum(t - bursts.HOUR < x <= t for x in times)
        earlier = [x // bursts.DAY for x in times if x // bursts.DAY < day]
        if n >= 4 and n * len(set(earlier)) >= 0.1 * len(earlier):
            wanted.setdefault(day, (t, n))
    assert wanted
    for chunks in (1, 2, 40, 260):
        state, found = ([], [], 0, 0, -1, 0, -1), {}
        for part in np.array_split(times, chunks):
            at, counts = np.unique(part, return_counts=True)
            state, alerts = bursts.find_bursts(state, at, counts, 4, 0.1)
            found |= {day: (t, n) for day, t, n in alerts}
        assert found == wanted
        assert len(state[0]) <= 4


