"""Attach a one-row global aggregate (a grand total, an anchor date) to every row.

The totals frame comes from an aggregation without grouping keys, so it has
exactly one row; it is broadcast and joined on a constant key, which Spark
plans as a broadcast hash join with no shuffle of the main side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEY = "_one_row_key"


def attach_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """``df`` with the columns of the single-row ``totals`` added to each row."""
    left = df.withColumn(_KEY, F.lit(1))
    right = F.broadcast(totals.withColumn(_KEY, F.lit(1)))
    return left.join(right, _KEY).drop(_KEY)
