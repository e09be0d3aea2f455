"""Streaming jobs end equal to the batch analyses, across a stop and restart."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from souk import queries as q
from souk.operators.cleaning import dedup_rows
from souk.streaming import jobs
from tests.compare import _norm
from tests.conftest import tables


def _land(spark, table_path: str, landing: str, parts: range, n_parts: int) -> None:
    # Arrival order: consecutive runs of table rows, one folder per arrival.
    df = spark.read.parquet(table_path).withColumn("_pos", F.monotonically_increasing_id())
    cuts = df.approxQuantile("_pos", [i / n_parts for i in range(1, n_parts)], 0.0)
    tagged = df.withColumn("_b", sum((F.col("_pos") > F.lit(c)).cast("int") for c in cuts))
    for i in parts:
        (tagged.where(F.col("_b") == i).drop("_pos", "_b").coalesce(1).write.mode("overwrite")
         .parquet(os.path.join(landing, f"arrival_{i:04d}")))


def _rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=str)


CASES = [
    ("order_headers", "order_stream_kpis", jobs.run_order_stream_kpis,
     jobs.order_stream_kpis_result, q.executive_kpis),
    ("reviews", "review_stream_delay_impact", jobs.run_review_stream_delay_impact,
     jobs.review_stream_delay_impact_result, q.review_delay_impact),
    ("payments", "payment_stream_type_totals", jobs.run_payment_stream_type_totals,
     jobs.payment_stream_type_totals_result, q.payment_type_analysis),
    ("order_items", "item_stream_monthly_revenue", jobs.run_item_stream_monthly_revenue,
     jobs.item_stream_monthly_revenue_result, q.monthly_revenue),
]


@pytest.mark.parametrize("table,name,run,result,batch", CASES, ids=[c[1] for c in CASES])
def test_stream_equals_batch_after_restart(spark, scratch_dir, table, name, run, result, batch):
    src = tables("odd")
    landing, out = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "out")
    path = os.path.join(src, f"{table}.parquet")
    _land(spark, path, landing, range(0, 2), 4)
    run(spark, landing, src, out)
    _land(spark, path, landing, range(2, 4), 4)
    run(spark, landing, src, out)
    run(spark, landing, src, out)  # nothing new: a rerun must not count twice
    assert _rows(result(spark, out)) == _rows(batch(spark, src))


def test_daily_status_counts_sum_to_clean_rows(spark, scratch_dir):
    src = tables("odd")
    landing, out = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "out")
    _land(spark, os.path.join(src, "order_headers.parquet"), landing, range(0, 3), 3)
    jobs.run_daily_order_status_stream(spark, landing, out)
    got = jobs.daily_order_status_stream_result(spark, out)
    clean = q.clean_orders(spark, src)
    want = clean.groupBy(F.to_date("order_purchase_timestamp").alias("purchase_date"),
                         "order_status").agg(F.count(F.lit(1)).alias("order_rows"))
    assert _rows(got) == _rows(want)
    assert got.agg(F.sum("order_rows")).first()[0] == clean.count()


def test_stream_drops_only_exact_repeats(spark, scratch_dir):
    rows = [("a", None), ("a", None), ("a", ""), ("a", "null"), ("a,b", "c"), ("a", "b,c"),
            (None, "a"), ('a","b', "c"), ("a", 'b","c'), ("a", "")]
    schema = "x string, y string"
    for part in (rows[:5], rows[5:]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch_dir}/in")
    query = (dedup_rows(stream).writeStream.format("parquet").trigger(availableNow=True)
             .option("checkpointLocation", f"{scratch_dir}/state").start(f"{scratch_dir}/out"))
    query.awaitTermination()
    found = [tuple(r) for r in spark.read.schema(schema).parquet(f"{scratch_dir}/out").collect()]
    assert len(found) == len(set(rows)) and set(found) == set(rows)
