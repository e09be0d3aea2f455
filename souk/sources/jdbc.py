"""External SQL database: replace tables in batches, read query results in parallel slices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BATCH_ROWS = 5000


def jdbc_sink(df: DataFrame, url: str, table: str, properties: dict | None = None,
              batch_rows: int = BATCH_ROWS) -> None:
    """Replace ``table`` with ``df``, inserting ``batch_rows`` rows per round trip.

    Overwrite drops and recreates only this table; others in the database stay.
    """
    (df.write.mode("overwrite").option("batchsize", batch_rows)
     .jdbc(url, table, properties=properties or {}))


def jdbc_scan(spark: SparkSession, url: str, query: str, partition_column: str,
              lower: int, upper: int, partitions: int,
              properties: dict | None = None) -> DataFrame:
    """Rows of ``query``, read by ``partitions`` tasks that each take a slice of a numeric column.

    The slices cover every value: rows below ``lower`` or above ``upper`` go
    to the first and last slice, so nothing is lost or read twice.
    """
    return spark.read.jdbc(url, f"({query}) AS q", column=partition_column,
                           lowerBound=lower, upperBound=upper, numPartitions=partitions,
                           properties=properties or {})


def load_tables(tables: dict[str, DataFrame], url: str, properties: dict | None = None) -> None:
    """Replace one database table per clean table, in batches."""
    for name, df in tables.items():
        jdbc_sink(df, url, name, properties)
