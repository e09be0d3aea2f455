"""Whole jobs write replaceable outputs: reruns give the same tables and counts."""

from __future__ import annotations

import os

from souk import queries as q
from souk.marketplace import Marketplace
from souk.plans import warehouse
from souk.schemas import CLEAN_TABLES
from souk.sources.tables import read_clean_tables
from tests.conftest import tables


def _multiset(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_cleaning_job_rerun_gives_identical_tables(spark, scratch_dir):
    out = os.path.join(scratch_dir, "clean")
    first_rows = warehouse.clean_marketplace_tables(spark, tables("sf0.001"), out).collect()
    first = sorted(map(tuple, first_rows), key=str)
    snapshot = {n: _multiset(df) for n, df in read_clean_tables(spark, out).items()}
    second = _multiset(warehouse.clean_marketplace_tables(spark, tables("sf0.001"), out))
    assert first == second
    again = read_clean_tables(spark, out)
    assert all(_multiset(again[n]) == snapshot[n] for n in CLEAN_TABLES)
    summary = {r.table_name: r for r in first_rows}
    assert summary["orders"].row_count == q.clean_orders(spark, tables("sf0.001")).count()


def _rounded(df):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)


def test_export_writes_thirteen_ordered_results(spark, scratch_dir):
    out = os.path.join(scratch_dir, "export")
    manifest = {r.result_name: (r.row_count, r.column_count) for r in
                warehouse.export_analyses(Marketplace(spark, tables("sf0.01")), out).collect()}
    assert len(manifest) == 13
    monthly = spark.read.option("header", True).csv(os.path.join(out, "monthly_revenue"))
    months = [r.purchase_year_month for r in monthly.collect()]
    assert months == sorted(months) and manifest["monthly_revenue"][0] == len(months)


def test_layout_buckets_make_order_joins_shuffle_free(spark, scratch_dir):
    clean = os.path.join(scratch_dir, "clean")
    warehouse.clean_marketplace_tables(spark, tables("sf0.001"), clean)
    rows = warehouse.warehouse_layout(spark, clean, "layout_test",
                                      os.path.join(scratch_dir, "tables"), buckets=4).collect()
    assert {r.table_name for r in rows} == {"orders", "order_items", "payments", "reviews"}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = spark.table("layout_test.order_items").join(
            spark.table("layout_test.payments"), "order_id")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "Exchange hashpartitioning" not in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_cleaning_job_fails_before_writing_when_an_input_is_missing(spark, scratch_dir):
    import pytest
    from pyspark.errors import AnalysisException

    from tests.fixtures import edge_case_rows, write_raw_tables
    raw = write_raw_tables(spark, os.path.join(scratch_dir, "raw"), edge_case_rows())
    partial = os.path.join(scratch_dir, "partial")
    os.makedirs(partial)
    for name in os.listdir(raw):
        if name != "geolocation.parquet":
            os.symlink(os.path.join(raw, name), os.path.join(partial, name))
    out = os.path.join(scratch_dir, "clean")
    with pytest.raises(AnalysisException):
        warehouse.clean_marketplace_tables(spark, partial, out)
    assert not os.path.exists(out)


def test_reports_over_written_clean_tables_equal_reports_over_raw(spark, scratch_dir):
    from souk.plans import analyses
    out = os.path.join(scratch_dir, "clean")
    warehouse.clean_marketplace_tables(spark, tables("sf0.001"), out)
    clean = Marketplace.from_clean(spark, out)
    raw = Marketplace(spark, tables("sf0.001"))
    assert _multiset(analyses.executive_kpis(clean.fact_orders)) == _multiset(
        analyses.executive_kpis(raw.fact_orders))
    assert _multiset(analyses.monthly_revenue(clean.fact_items)) == _multiset(
        analyses.monthly_revenue(raw.fact_items))
