"""Upserts into a current-state table keyed by order id.

Each key keeps the row that got furthest: a delivered one, then one that ended
without delivery, then by carrier and approval time. Among equals the latest batch
wins, then the larger row hash, so the result depends neither on the order of
arrival of old snapshots nor on partitioning.
The winner is chosen with ``max_by`` in a grouped aggregation, which
combines on the map side, so a key re-sent many times costs one row per
task in the shuffle.

``OrderSnapshots`` keeps the current state stored in buckets of keys. A batch of
re-sent rows reads and writes only the buckets of its own keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souk.functions.parse import parse_timestamp
from souk.schemas import RAW_SCHEMAS
from souk.sources.parts import StoredParts


def merge_order_snapshots(current: DataFrame, updates: DataFrame,
                          batch_col: str = "batch_id", key: str = "order_id") -> DataFrame:
    """Current state after applying ``updates`` to ``current`` (same columns, with batch_col)."""
    both = current.unionByName(updates)
    data_cols = [c for c in both.columns]
    status = F.coalesce(F.lower(F.trim("order_status")), F.lit(""))
    progress = F.struct(
        ((status == "delivered")
         | parse_timestamp("order_delivered_customer_date").isNotNull()).alias("_d"),
        status.isin("canceled", "unavailable").alias("_e"),
        parse_timestamp("order_delivered_carrier_date").isNotNull().alias("_c"),
        parse_timestamp("order_approved_at").isNotNull().alias("_a"),
        F.col(batch_col),
        F.xxhash64(*[F.col(c) for c in data_cols]).alias("_h"))
    winner = both.groupBy(key).agg(F.max_by(F.struct(*data_cols), progress).alias("_row"))
    return winner.select("_row.*")


class OrderSnapshots:
    """The current row of every order under ``folder``, in ``buckets`` parts by order id.

    Keep the number of buckets for the life of the table: a few hundred megabytes each is right.
    """

    schema = T.StructType([*RAW_SCHEMAS["order_headers"], T.StructField("batch_id", T.IntegerType())])

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 64):
        self.buckets, self.parts = buckets, StoredParts(spark, folder, by="bucket")

    def current(self) -> DataFrame:
        """One row per order, with the batch that it came in."""
        return self.parts.read("orders", self.schema)

    def apply(self, batch_id: int, updates: DataFrame) -> set[str]:
        """Merge one batch of raw order rows; returns the buckets written.

        A batch that was applied before changes nothing.
        """
        step = self.parts.next_step(str(batch_id))
        if step is None:
            return set()
        bucket = F.pmod(F.xxhash64("order_id"), F.lit(self.buckets)).cast("string")
        fresh = updates.select(*RAW_SCHEMAS["order_headers"].fieldNames(), F.lit(batch_id).alias("batch_id"))
        touched = {r[0] for r in fresh.select(bucket).distinct().collect()}
        merged = merge_order_snapshots(self.parts.read("orders", self.schema, touched), fresh)
        written = self.parts.write(merged.withColumn("bucket", bucket), "orders", touched,
                                   f"{self.parts.folder}/data/{step:06d}") if touched else []
        self.parts.record(str(batch_id), step, written)
        return touched
