"""Approximate product statistics against their exact counterparts."""

from __future__ import annotations

from tillroll.plans import products
from tillroll.sources.tables import load_tables


def test_approx_days_sold_within_five_percent(spark, odd_dir):
    purchases = load_tables(spark, odd_dir).purchases
    exact = dict(products.product_days_sold(purchases).collect())
    approx = dict(products.approx_product_days_sold(purchases).collect())
    assert set(approx) == {p for p in exact if p is not None}
    for pid, estimate in approx.items():
        assert abs(estimate - exact[pid]) <= 0.05 * exact[pid]


def test_approx_top_products_within_bounds(spark, odd_dir):
    purchases = load_tables(spark, odd_dir).purchases
    counts = {p: c for p, c in products.product_purchase_counts(purchases).collect() if p is not None}
    n = sum(counts.values())
    tenth = sorted(counts.values(), reverse=True)[min(9, len(counts) - 1)]
    top = products.approx_top_products(purchases).collect()
    assert len(top) == min(10, len(counts))
    for pid, estimate in top:
        assert abs(estimate - counts[pid]) <= 0.001 * n
        assert counts[pid] >= tenth - 0.002 * n
