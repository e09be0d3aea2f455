"""Fact tables laid out so that filters on several columns read few files.

Rows are sorted along a Z-order curve: the bits of each column's rank are interleaved, so
rows that agree in most of the columns lie near each other. Every file then holds a
narrow range of each column, and Parquet's minimum and maximum per file and row group let a
filter on any of them skip the rest. This does for reports what indexes on status, state,
score and category do for a database.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.marketplace import Marketplace
from souk.sources.files import union_all
from souk.sources.tables import stored_bytes

FILE_BYTES = 256 << 20
#: Columns that reports filter by, few-valued ones only.
FILTER_COLUMNS = {
    "fact_orders": ["order_status", "customer_state", "review_score"],
    "fact_order_items": ["order_status", "product_category_name_english", "seller_state", "customer_state"],
    "fact_payments": ["payment_type", "order_status"],
    "fact_reviews": ["review_score", "customer_state", "order_status"],
}
_BITS = 8
_MOST_VALUES = 4096


def _rank(df: DataFrame, column: str) -> Column:
    """Place of a value among all values of its column, from 0 to 2**_BITS - 1; NULL is first."""
    value = F.col(column)
    found = df.where(value.isNotNull()).select(value.alias("v"), value.cast("string").alias("t")).distinct().limit(
        _MOST_VALUES + 1).collect()
    if len(found) > _MOST_VALUES:
        raise ValueError(f"{column} has too many values to rank; cluster by columns with few")
    step = ((1 << _BITS) - 1) / max(1, len(found))
    ranks = {r["t"]: int((k + 1) * step) for k, r in enumerate(sorted(found))}
    return F.coalesce(F.try_element_at(F.from_json(F.lit(json.dumps(ranks)), "map<string,int>"), value.cast("string")),
                      F.lit(0))


def z_order_key(df: DataFrame, columns: list[str]) -> Column:
    """A number whose bits take turns between the ranks of ``columns``, highest bits first."""
    ranks = [_rank(df, c).cast("long") for c in columns]
    key = F.lit(0).cast("long")
    for bit in range(_BITS):
        for place, rank in enumerate(ranks):
            key = key + F.shiftleft(F.shiftright(rank, bit).bitwiseAND(F.lit(1)), bit * len(ranks) + place)
    return key


def save_clustered(df: DataFrame, table: str, path: str, columns: list[str], files: int) -> None:
    """Store ``df`` as ``table`` by purchase month, in about ``files`` files along the Z-order of ``columns``.

    Rows that agree in all of them are parted by order id, so no file depends on one value's share.
    """
    place = ["purchase_year_month", "_place", "order_id"]
    (df.withColumn("_place", z_order_key(df, columns)).repartitionByRange(files, *place).sortWithinPartitions(*place)
     .drop("_place").write.mode("overwrite").format("parquet").partitionBy("purchase_year_month")
     .option("path", path).saveAsTable(table))


def clustered_facts(spark: SparkSession, clean_dir: str, namespace: str, location: str,
                    file_bytes: int = FILE_BYTES) -> DataFrame:
    """Store the four facts of the clean tables for reports that filter; returns their layout and rows."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
    m = Marketplace.from_clean(spark, clean_dir)
    facts = {"fact_orders": m.fact_orders}
    files = stored_bytes(spark, clean_dir) // file_bytes + 1
    rows = []
    for name, columns in FILTER_COLUMNS.items():
        # Written plainly first: ranking and range finding read a fact several times.
        facts[name].write.mode("overwrite").option("compression", "zstd").parquet(f"{location}/unsorted/{name}")
        unsorted = spark.read.parquet(f"{location}/unsorted/{name}")
        if name == "fact_orders":
            facts |= m.facts_after(unsorted)
        save_clustered(unsorted, f"{namespace}.{name}", f"{location}/{name}", columns, files)
        rows.append(spark.table(f"{namespace}.{name}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit("purchase_year_month").alias("partitioned_by"),
            F.lit(", ".join(columns)).alias("clustered_by"), "row_count"))
    return union_all(rows)
