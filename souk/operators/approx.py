"""Approximate aggregates for very large inputs, with stated error bounds.

Sketches merge across tasks (HyperLogLog++ for distinct counts, the
Greenwald-Khanna summary behind percentile_approx for quantiles), so memory
per group stays fixed however many rows a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch (8,192 registers);
# three deviations stay inside a 5% error.
DISTINCT_RSD = 0.015
# percentile_approx accuracy: the rank error is at most 1 / accuracy of the rows.
QUANTILE_ACCURACY = 10_000


def approx_unique_customers_by_state(fact_orders: DataFrame) -> DataFrame:
    """Exact delivered orders and estimated distinct people per customer state.

    The sketch reads a 64-bit hash of the person id, which is never NULL, so
    a NULL person counts as one. The exact order count and the sketch are
    separate aggregations joined on the state: mixing a distinct count with
    a sketch in one aggregation would copy every row once per aggregate.
    """
    rows = fact_orders.where(F.col("order_status") == "delivered")
    exact = rows.groupBy("customer_state").agg(
        F.countDistinct("order_id").cast("bigint").alias("exact_orders"))
    sketch = rows.groupBy(F.col("customer_state").alias("_state")).agg(
        F.approx_count_distinct(F.xxhash64("customer_unique_id"), DISTINCT_RSD)
        .cast("double").alias("approx_unique_customers"))
    joined = exact.join(sketch, exact["customer_state"].eqNullSafe(sketch["_state"]))
    return joined.select("customer_state", "exact_orders", "approx_unique_customers")


def approx_delivery_time_quantiles(fact_orders: DataFrame) -> DataFrame:
    """Median and 90th percentile delivery days per state, rank error at most 0.01%."""
    rows = fact_orders.where(F.col("is_delivered") & F.col("delivery_time_days").isNotNull())
    agg = rows.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("delivery_time_days", [0.5, 0.9], QUANTILE_ACCURACY).alias("_q"))
    return agg.select("customer_state", "orders",
                      F.col("_q")[0].cast("int").alias("p50_delivery_days"),
                      F.col("_q")[1].cast("int").alias("p90_delivery_days"))


def approx_medians(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: exact non-NULL count and an approximate median (rank error <= 0.01%)."""
    aggs = []
    for c in columns:
        aggs += [F.count(c).alias(f"n_{c}"),
                 F.percentile_approx(F.col(c).cast("double"), 0.5, QUANTILE_ACCURACY)
                 .alias(f"m_{c}")]
    one = df.agg(*aggs)
    pairs = [F.struct(F.lit(c).alias("feature"), F.col(f"n_{c}").cast("bigint").alias("non_null"),
                      F.col(f"m_{c}").cast("double").alias("approx_median")) for c in columns]
    return one.select(F.inline(F.array(*pairs)))
