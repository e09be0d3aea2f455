"""Hand-built edge rows for the review response, instalment and freight measures."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from souk import queries as q
from souk.plans.dashboards import (
    freight_cost_by_route,
    installment_plan_distribution,
    review_response_time,
)
from tests.fixtures import edge_case_rows, write_raw_tables

REVIEW_SCHEMA = ("review_score int, has_review_comment int, review_creation_date timestamp, "
                 "review_answer_timestamp timestamp")
PAYMENT_SCHEMA = "order_id string, payment_installments int, payment_value decimal(18,2)"
ITEM_SCHEMA = ("order_id string, order_status string, seller_state string, customer_state string, "
               "price decimal(18,2), freight_value decimal(18,2)")


def test_review_response_time_bounds_and_missing_answers(spark):
    day = datetime(2024, 3, 1)
    rows = [
        (5, 1, day, datetime(2024, 3, 2)),           # exactly one day: counts as within a day
        (5, 0, day, datetime(2024, 3, 2, 0, 0, 1)),  # one second over
        (5, 0, day, None),                           # never answered: not timed
        (None, None, day, datetime(2024, 3, 1, 12)),  # no score: its own group
    ]
    got = {r.review_score: r for r in review_response_time(
        spark.createDataFrame(rows, REVIEW_SCHEMA)).collect()}
    five = got[5]
    assert (five.total_reviews, five.reviews_with_comment, five.answered_reviews) == (3, 1, 2)
    # (86400 + 86401) seconds / 2 answers = 24.000138... hours
    assert five.average_response_hours == 24.0
    assert five.answered_within_day_percentage == 50.0
    none = got[None]
    assert (none.total_reviews, none.reviews_with_comment, none.answered_reviews) == (1, 0, 1)
    assert none.average_response_hours == 12.0
    assert none.answered_within_day_percentage == 100.0


def test_installment_shares_cover_all_records(spark):
    rows = [("o1", 1, Decimal("10.00")), ("o1", 1, Decimal("5.01")), ("o2", 3, Decimal("30.00")),
            ("o3", None, Decimal("7.50")), ("o4", 3, Decimal("0.00")), ("o4", 3, Decimal("0.00"))]
    got = {r.payment_installments: r for r in installment_plan_distribution(
        spark.createDataFrame(rows, PAYMENT_SCHEMA)).collect()}
    assert got[1].total_payment_records == 2 and got[1].total_orders == 1
    assert got[1].total_payment_value == 15.01 and got[1].average_payment_value == 7.51
    assert got[3].total_payment_records == 3 and got[3].total_orders == 2
    assert got[3].average_payment_value == 10.0
    assert got[None].record_share_percentage == 16.67
    assert [got[k].record_share_percentage for k in (1, 3)] == [33.33, 50.0]


def test_freight_routes_keep_unknown_states_apart(spark):
    rows = [
        ("o1", "delivered", "SP", "SP", Decimal("100.00"), Decimal("10.00")),
        ("o1", "delivered", "RJ", "SP", Decimal("50.00"), Decimal("20.00")),
        ("o2", "delivered", None, "SP", Decimal("40.00"), Decimal("4.00")),   # seller state unknown
        ("o3", "shipped", "SP", "SP", Decimal("999.00"), Decimal("99.00")),   # not delivered
        ("o4", "delivered", "SP", "SP", Decimal("0.00"), Decimal("3.00")),
    ]
    got = {(r.customer_state, r.same_state_shipping): r for r in freight_cost_by_route(
        spark.createDataFrame(rows, ITEM_SCHEMA)).collect()}
    assert set(got) == {("SP", True), ("SP", False), ("SP", None)}
    same = got[("SP", True)]
    assert (same.total_items, same.total_orders, same.total_freight) == (2, 2, 13.0)
    assert same.freight_share_percentage == 13.0 and same.average_freight_per_item == 6.5
    assert got[("SP", False)].freight_share_percentage == 40.0
    assert got[("SP", None)].total_price == 40.0


def test_category_slices_count_each_order_once_per_category(spark):
    from souk.plans.dashboards import kpi_measures_by_category

    # Made up: order 1 has two toys and a book, order 2 (same person) a toy, order 3 no items.
    orders = spark.createDataFrame(
        [("1", "p", 5.0, 1, 0, 0), ("2", "p", 3.0, 0, 1, 0), ("3", "q", 1.0, 0, 1, 1)],
        "order_id string, customer_unique_id string, review_score double, is_late_delivery int, "
        "is_on_time_delivery int, is_low_review int").selectExpr(
        "*", "'delivered' as order_status", "99.0 as total_revenue", "9.0 as total_freight", "108.0 as total_order_value")
    items = spark.createDataFrame(
        [("1", "t"), ("1", "t"), ("1", "b"), ("2", "t")], "order_id string, product_id string").selectExpr(
        "*", "cast(10 as decimal(12,2)) as price", "cast(1 as decimal(12,2)) as freight_value",
        "cast(11 as decimal(12,2)) as item_total_value")
    products = spark.createDataFrame([("t", "toys"), ("b", "books")],
                                     "product_id string, product_category_name_english string")
    rows = [tuple(r)[:8] for r in kpi_measures_by_category(orders, items, products).collect()]
    assert rows == [("books", 1, 1, 0.0, 10.0, 1.0, 11.0, 10.0), ("toys", 2, 1, 100.0, 30.0, 3.0, 33.0, 15.0),
                    (None, 1, 1, 0.0, 0.0, 0.0, 0.0, 0.0)]


def test_routes_of_unknown_sellers_are_kept(spark, scratch_dir):
    rows = edge_case_rows()
    rows["order_items"] = [*rows["order_items"], ("o1", 5, "pa", "nobody", None, "1.00", "1.00")]
    routes = q.transit_route_performance(spark, write_raw_tables(spark, scratch_dir, rows)).collect()
    assert {(r["seller_state"], r["customer_state"]): r["delivered_orders"] for r in routes} == {
        ("SP", "SP"): 3, (None, "SP"): 2}  # o1 ships from both, o4 has no items
