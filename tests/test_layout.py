"""Clustered facts hold the same rows, and a filter can skip most of their files."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
import pytest

from souk import queries as q
from souk.marketplace import Marketplace
from souk.plans import warehouse
from souk.plans.layout import save_clustered, z_order_key
from tests.conftest import tables
from tests.fixtures import edge_case_rows, write_raw_tables


def files_to_read(folder: str, column: str, value) -> int:
    """Files whose least and greatest values allow ``value``."""
    may = 0
    for path in glob.glob(f"{folder}/**/*.parquet", recursive=True):
        meta = pq.ParquetFile(path).metadata
        at = meta.schema.names.index(column)
        stats = [meta.row_group(g).column(at).statistics for g in range(meta.num_row_groups)]
        may += any(s.has_min_max and s.min <= value <= s.max for s in stats)
    return may


def test_filters_skip_files(spark, scratch_dir):
    spark.sql("CREATE NAMESPACE IF NOT EXISTS clustered_test")
    facts = q.fact_orders(spark, tables("sf0.1")).where("purchase_year_month in ('2023-03', '2023-04')")
    facts.write.parquet(f"{scratch_dir}/facts")
    facts = spark.read.parquet(f"{scratch_dir}/facts")
    facts.repartitionByRange(40, "purchase_year_month", "order_id").write.partitionBy("purchase_year_month").parquet(
        f"{scratch_dir}/plain")
    save_clustered(facts, "clustered_test.fact_orders", f"{scratch_dir}/clustered",
                   ["order_status", "customer_state", "review_score"], 40)
    stored = spark.table("clustered_test.fact_orders").select(*facts.columns)
    assert stored.exceptAll(facts).count() == 0 and facts.exceptAll(stored).count() == 0
    for column in ["order_status", "customer_state", "review_score"]:
        values = [r[0] for r in facts.select(column).distinct().collect() if r[0] is not None]
        clustered, plain = (sum(files_to_read(f"{scratch_dir}/{f}", column, v) for v in values)
                            for f in ("clustered", "plain"))
        assert clustered < 0.75 * plain, (column, clustered, plain)


def test_key_takes_bits_in_turn(spark):
    df = spark.createDataFrame([(a, b) for a in "xyz" for b in (1.0, 2.5)] + [(None, None)], "a string, b double")
    keys = {(r["a"], r["b"]): r["k"] for r in df.select("*", z_order_key(df, ["a", "b"]).alias("k")).collect()}
    assert keys[None, None] == 0 and keys["z", 2.5] == max(keys.values()) == 2 ** 16 - 1 and len(set(keys.values())) == 7
    with pytest.raises(ValueError):
        many = spark.range(5000)
        many.select(z_order_key(many, ["id"])).count()


def test_buckets_follow_the_data(spark, scratch_dir, monkeypatch):
    warehouse.clean_marketplace_tables(spark, tables("sf0.001"), scratch_dir)
    assert warehouse.bucket_count(spark, scratch_dir) == 1
    monkeypatch.setattr(warehouse, "BUCKET_BYTES", 5000)
    assert warehouse.bucket_count(spark, scratch_dir) >= 8
    rows = q.warehouse_layout(spark, tables("sf0.001")).collect()
    assert len(rows) == 8 and all(r["row_count"] for r in rows)
    assert {r["clustered_by"] is None for r in rows} == {True, False}


def test_facts_follow_the_stored_order_fact(spark, scratch_dir):
    m = Marketplace(spark, write_raw_tables(spark, f"{scratch_dir}/raw", edge_case_rows()))
    m.fact_orders.write.parquet(f"{scratch_dir}/fact_orders")
    later = m.facts_after(spark.read.parquet(f"{scratch_dir}/fact_orders"))
    for name, expected in {"fact_order_items": m.fact_items, "fact_payments": m.fact_payments,
                           "fact_reviews": m.fact_reviews}.items():
        assert not any("customers.parquet" in f or "order_headers.parquet" in f for f in later[name].inputFiles())
        assert later[name].schema == expected.schema
        assert later[name].exceptAll(expected).isEmpty() and expected.exceptAll(later[name]).isEmpty()
