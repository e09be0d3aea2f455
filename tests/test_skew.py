"""Hot keys: salted joins equal plain joins and spread a hot key over several tasks."""

from __future__ import annotations

from pyspark.sql import functions as F

from souk.operators.cleaning import dedup_rows
from souk.operators.joins import salted_left_join


def test_salted_join_equals_plain_join_with_a_hot_key(spark):
    # A third of the items belong to seller 0; seller 7 has no dimension row.
    items = spark.range(3000).select(
        F.col("id").cast("string").alias("order_id"), F.lit(1).alias("order_item_id"),
        F.when(F.col("id") % 3 == 0, F.lit("0")).otherwise((F.col("id") % 8).cast("string"))
        .alias("seller_id"))
    sellers = spark.createDataFrame([(str(i), f"state{i}") for i in range(7)] + [("3", "dup")],
                                    "seller_id string, seller_state string")
    salted = salted_left_join(items, sellers, "seller_id", ["order_id", "order_item_id"], 8)
    plain = items.join(sellers, "seller_id", "left")
    key = ["order_id", "order_item_id", "seller_id", "seller_state"]
    assert sorted(map(tuple, salted.select(key).collect()), key=str) == sorted(
        map(tuple, plain.select(key).collect()), key=str)
    hot = items.where(F.col("seller_id") == "0").select(
        F.pmod(F.xxhash64("order_id", "order_item_id"), F.lit(8)).alias("s"))
    spread = hot.groupBy("s").count().collect()
    assert len(spread) == 8 and max(r["count"] for r in spread) < 0.25 * hot.count()


def test_dedup_collapses_a_hot_copy_group(spark):
    # One row copied 1,000 times next to 2,000 distinct rows.
    hot = spark.range(1000).select(F.lit("x").alias("a"), F.lit(1).alias("b"))
    rest = spark.range(2000).select(F.col("id").cast("string").alias("a"), F.lit(2).alias("b"))
    out = dedup_rows(hot.unionByName(rest))
    assert out.count() == 2001
