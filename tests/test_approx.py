"""Approximate aggregates stay inside their stated error against exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from souk import queries as q
from souk.learning.features import NUMERIC_FEATURES
from tests.conftest import tables


def test_unique_customers_within_five_percent(spark):
    d = tables("sf0.01")
    fo = q.fact_orders(spark, d).where(F.col("order_status") == "delivered")
    exact = {r[0]: r[1] for r in fo.groupBy("customer_state").agg(
        F.countDistinct(F.struct("customer_unique_id"))).collect()}
    got = {r.customer_state: r for r in q.approx_unique_customers_by_state(spark, d).collect()}
    assert set(got) == set(exact)
    for state, n in exact.items():
        assert abs(got[state].approx_unique_customers - n) <= 0.05 * n
    orders = {r[0]: r[1] for r in fo.groupBy("customer_state").agg(
        F.countDistinct("order_id")).collect()}
    assert all(got[s].exact_orders == orders[s] for s in orders)


def _rank_ok(values: list, answer, q: float, tol: float) -> bool:
    values = sorted(values)
    n = len(values)
    positions = [i + 1 for i, v in enumerate(values) if v == answer]
    return bool(positions) and any(abs(p - q * n) <= tol * n + 1 for p in positions)


def test_delivery_quantiles_within_rank_error(spark):
    d = tables("sf0.01")
    fo = q.fact_orders(spark, d).where(F.col("is_delivered") &
                                       F.col("delivery_time_days").isNotNull())
    by_state: dict = {}
    for r in fo.select("customer_state", "delivery_time_days").collect():
        by_state.setdefault(r[0], []).append(r[1])
    for r in q.approx_delivery_time_quantiles(spark, d).collect():
        vals = by_state[r.customer_state]
        assert r.orders == len(vals) and r.p50_delivery_days <= r.p90_delivery_days
        assert _rank_ok(vals, r.p50_delivery_days, 0.5, 0.01)
        assert _rank_ok(vals, r.p90_delivery_days, 0.9, 0.01)


def test_feature_medians_within_rank_error(spark):
    d = tables("sf0.01")
    ds = q.low_review_dataset(spark, d).select(*NUMERIC_FEATURES).collect()
    got = {r.feature: r for r in q.approx_feature_medians(spark, d).collect()}
    assert list(got) == NUMERIC_FEATURES
    for c in NUMERIC_FEATURES:
        vals = [float(r[c]) for r in ds if r[c] is not None]
        assert got[c].non_null == len(vals)
        assert _rank_ok(vals, got[c].approx_median, 0.5, 0.001)
