"""Upserts keep the latest batch's row per order, and the furthest-progressed row within a batch."""

from __future__ import annotations

from pyspark.sql import functions as F

from souk.operators.snapshots import OrderSnapshots, merge_order_snapshots
from souk.schemas import RAW_SCHEMAS
from tests.conftest import tables

SCHEMA = RAW_SCHEMAS["order_headers"].simpleString()[:-1] + ",batch_id:int>"


def _row(order_id, status, carrier, delivered, batch):
    return (order_id, "c1", status, "2024-01-01 10:00:00", "2024-01-01 11:00:00", carrier,
            delivered, "2024-01-20 00:00:00", batch)


def test_latest_batch_then_progress_wins(spark):
    current = spark.createDataFrame([
        _row("o1", "shipped", "2024-01-02 00:00:00", None, 0),
        _row("o2", "processing", None, None, 0),
    ], SCHEMA)
    updates = spark.createDataFrame([
        _row("o1", "delivered", "2024-01-02 00:00:00", "2024-01-09 00:00:00", 1),
        # Same batch: an older shipped snapshot of o3 next to its delivered row.
        _row("o3", "shipped", "2024-01-02 00:00:00", None, 1),
        _row("o3", "delivered", "2024-01-02 00:00:00", "2024-01-10 00:00:00", 1),
    ], SCHEMA)
    merged = {r.order_id: r for r in merge_order_snapshots(current, updates).collect()}
    assert set(merged) == {"o1", "o2", "o3"}
    assert merged["o1"].order_status == "delivered" and merged["o1"].batch_id == 1
    assert merged["o2"].order_status == "processing"
    assert merged["o3"].order_status == "delivered"


def test_merge_is_idempotent(spark):
    rows = spark.createDataFrame([_row("o1", "shipped", None, None, 0)], SCHEMA)
    once = merge_order_snapshots(rows, rows.limit(0))
    twice = merge_order_snapshots(once, rows.limit(0))
    assert [tuple(r) for r in once.collect()] == [tuple(r) for r in twice.collect()]


def test_old_snapshot_in_a_later_batch_does_not_undo_delivery(spark):
    delivered = spark.createDataFrame(
        [_row("o1", " Delivered ", "2024-01-02 00:00:00", "2024-01-09 00:00:00", 0)], SCHEMA)
    late = spark.createDataFrame([_row("o1", "shipped", "2024-01-02 00:00:00", None, 5)], SCHEMA)
    for first, then in ((delivered, late), (late, delivered)):
        assert merge_order_snapshots(first, then).first()["order_status"] == " Delivered "


def test_a_batch_rewrites_only_the_buckets_of_its_keys(spark, scratch_dir):
    rows = spark.read.parquet(f"{tables('odd')}/order_headers.parquet")
    early = rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(3)) > 0)
    late = rows.exceptAll(early)
    table = OrderSnapshots(spark, scratch_dir, buckets=16)
    assert len(table.apply(0, early)) == 16
    before = table.parts.folders()["orders"]
    few = late.orderBy("order_id", *rows.columns[1:]).limit(3).cache()
    touched = table.apply(1, few)
    after = table.parts.folders()["orders"]
    assert 0 < len(touched) <= 3 and {b for b in after if after[b] != before[b]} == touched
    assert table.apply(1, few) == set() and table.parts.folders()["orders"] == after

    tagged = early.withColumn("batch_id", F.lit(0)).unionByName(few.withColumn("batch_id", F.lit(1)))
    want = merge_order_snapshots(tagged.limit(0), tagged)
    assert sorted(map(tuple, table.current().collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
