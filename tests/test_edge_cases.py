"""Hand-computed expectations on five orders that pin the NULL, day and rounding rules."""

from __future__ import annotations

import datetime as dt

import pytest

from souk import queries as q
from tests.fixtures import edge_case_rows, write_raw_tables


@pytest.fixture(scope="module")
def edge_dir(spark, tmp_path_factory):
    return write_raw_tables(spark, str(tmp_path_factory.mktemp("edge")), edge_case_rows())


def _by(rows, key):
    return {r[key]: r for r in rows}


def test_delivery_spans_and_flags(spark, edge_dir):
    rows = _by(q.clean_orders(spark, edge_dir).collect(), "order_id")
    got = {k: (r.delivery_time_days, r.estimated_delivery_time_days, r.delivery_delay_days,
               r.is_late_delivery, r.is_on_time_delivery) for k, r in rows.items()}
    assert got == {"o1": (7, 8, -1, 0, 1), "o2": (10, 6, 4, 1, 0), "o3": (7, 6, 0, 0, 1),
                   "o4": (None, 9, None, 0, 0), "o5": (None, 10, None, 0, 0)}
    assert rows["o2"].order_status == "delivered" and rows["o2"].is_delivered
    assert not rows["o5"].is_delivered


def test_item_filter_and_freight_share(spark, edge_dir):
    items = q.clean_order_items(spark, edge_dir).collect()
    o3 = [r for r in items if r.order_id == "o3"]
    assert len(o3) == 1 and float(o3[0].price) == 0.0 and o3[0].freight_percentage is None
    assert len(items) == 6


def test_order_fact_review_rules(spark, edge_dir):
    rows = _by(q.fact_orders(spark, edge_dir).collect(), "order_id")
    assert rows["o2"].review_score == 2.5
    assert (rows["o2"].is_low_review, rows["o2"].is_high_review) == (1, 1)
    assert rows["o3"].review_score is None and rows["o3"].is_low_review is None
    assert float(rows["o4"].total_revenue) == 0.0 and rows["o4"].total_items == 0


def test_executive_kpis(spark, edge_dir):
    r = q.executive_kpis(spark, edge_dir).first()
    assert tuple(r) == (4, 190.0, 22.0, 212.0, 47.5, 3.5, 25.0, 50.0, 33.33)


def test_monthly_revenue_uses_first_purchase_date(spark, edge_dir):
    rows = [tuple(r) for r in q.monthly_revenue(spark, edge_dir).collect()]
    assert rows[:2] == [("2018-01", dt.date(2018, 1, 1), 1, 150.0, 15.0, 165.0, 150.0),
                        ("2018-02", dt.date(2018, 2, 3), 2, 40.0, 7.0, 47.0, 20.0)]


def test_review_delay_impact_any_status(spark, edge_dir):
    rows = {r[0]: tuple(r)[1:] for r in q.review_delay_impact(spark, edge_dir).collect()}
    assert rows == {"On time / Early": (1, 5.0, 0.0, 100.0),
                    "4-7 days late": (2, 2.5, 50.0, 50.0),
                    "Unknown": (2, 2.0, 50.0, 0.0)}


def test_item_review_join_multiplies_rows(spark, edge_dir):
    from souk.marketplace import Marketplace
    from souk.plans import analyses
    m = Marketplace(spark, edge_dir)
    rows = {r[0]: tuple(r)[1:] for r in
            analyses.low_review_categories(m.fact_items, m.fact_reviews, 1, 20).collect()}
    assert rows == {"a": (2, 3.0, 40.0, 180.0), "b": (2, 5.0, 0.0, 50.0)}


def test_late_items_per_order(spark, edge_dir):
    from souk.marketplace import Marketplace
    from souk.plans import analyses
    m = Marketplace(spark, edge_dir)
    rows = {r[0]: tuple(r)[1:] for r in
            analyses.delivery_delay_by_product_category(m.fact_items, 1, 20).collect()}
    assert rows == {"a": (2, 9.0, 2.33, 100.0), "b": (2, 7.0, -0.5, 0.0)}


def test_audit_counts_columns_that_are_not_declared(spark, tmp_path):
    folder = write_raw_tables(spark, str(tmp_path), edge_case_rows())
    wider = spark.read.parquet(f"{folder}/sellers.parquet").selectExpr("*", "cast(null as string) as note")
    rows = [tuple(r) for r in wider.collect()]
    spark.createDataFrame(rows, wider.schema).write.mode("overwrite").parquet(f"{folder}/sellers.parquet")
    audit = _by(q.raw_data_quality_summary(spark, folder).collect(), "table_name")["sellers"]
    assert (audit.row_count, audit.column_count, audit.null_cells) == (1, 5, 1)
