"""Table audits: row, column, NULL-cell and repeated-row counts; input inventory."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.sources.files import union_all


def table_quality(df: DataFrame, name: str) -> DataFrame:
    """One row: rows, columns, NULL cells over all columns, rows minus distinct rows.

    One pass: rows are grouped on every column (NULLs equal; copies combine
    on the map side), then one weighted aggregation over the groups gives
    the row count (sum of group sizes), the distinct rows (groups) and the
    NULL cells (NULLs in the row times its group size).
    """
    nulls = sum((F.col(c).isNull().cast("long") for c in df.columns), F.lit(0).cast("long"))
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    totals = groups.agg(F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct"),
                        F.sum(nulls * F.col("_copies")).alias("_nulls"))
    return totals.select(
        F.lit(name).alias("table_name"),
        F.coalesce("_rows", F.lit(0)).cast("bigint").alias("row_count"),
        F.lit(len(df.columns)).cast("int").alias("column_count"),
        F.coalesce("_nulls", F.lit(0)).cast("bigint").alias("null_cells"),
        (F.coalesce("_rows", F.lit(0)) - F.col("_distinct")).cast("bigint").alias(
            "duplicate_rows"))


def data_quality_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_quality`` of every table, one row each, in the given order."""
    return union_all([table_quality(df, name) for name, df in tables.items()])


def source_inventory(spark: SparkSession, tables_dir: str, expected: list[str],
                     suffix: str = ".parquet") -> DataFrame:
    """Per expected input: present?, rows, columns and column names (NULLs when missing).

    Extra files in the folder are ignored.
    """
    frames = []
    for name in expected:
        path = os.path.join(tables_dir, f"{name}{suffix}")
        try:
            df = spark.read.parquet(path)
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                raise
            frames.append(spark.createDataFrame(
                [(name, False, None, None, None)],
                "source_name string, is_present boolean, row_count bigint, "
                "column_count int, column_names array<string>"))
            continue
        cols = df.columns
        frames.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("source_name"), F.lit(True).alias("is_present"),
            F.col("row_count").cast("bigint"), F.lit(len(cols)).cast("int").alias("column_count"),
            F.array(*[F.lit(c) for c in cols]).alias("column_names")))
    return union_all(frames)
