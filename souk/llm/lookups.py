"""Look keys up in a table of groups when a few groups may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A group is large from this part of all rows on, so there are never more large groups than this.
LARGE_PART = 1000


def look_up(rows: DataFrame, groups: DataFrame, keys: list[str], size: str, total: int,
            spread: str) -> DataFrame:
    """``rows`` with the other columns of their group, null where ``groups`` has no such key.

    ``groups`` has one row per key, with the number of rows of the group in ``size``;
    the sizes add up to ``total`` at most. Groups above a thousandth of it are under a
    thousand, so they go to every task, and their rows stay where they are. All
    others are joined on the key. In that join, rows that have their answer are dealt
    by the column ``spread``, which should differ within a group.
    """
    limit = total / LARGE_PART
    values = [c for c in groups.columns if c not in keys]
    packed = groups.select(*keys, F.struct(*values).alias("_group"))
    weight = F.col("_group")[size]
    large = packed.where(weight > limit).select(*keys, F.col("_group").alias("_large"))
    small = packed.where(weight <= limit).select(*keys, F.col("_group").alias("_small"),
                                                 F.lit(0).cast("long").alias("_deal"))
    near = rows.join(F.broadcast(large), keys, "left")
    deal = F.when(F.col("_large").isNull(), 0).otherwise(F.xxhash64(spread))
    found = near.withColumn("_deal", deal.cast("long")).join(small, [*keys, "_deal"], "left")
    group = F.coalesce("_large", "_small")
    return found.select(*rows.columns, *[group[v].alias(v) for v in values])
