"""Exact global ranks and quantile tiles without a single-partition window.

A window function with ORDER BY and no PARTITION BY moves every row into one
task. ``global_rank`` instead range-partitions on the full sort key, sorts
within each partition, and numbers rows inside each partition. The numbered
rows are checkpointed to the shared folder, so the partition layout is
frozen. Then the per-partition counts (one row per partition) are turned into
running offsets and broadcast back. The broadcast side is bounded by the
number of partitions, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.operators.totals import attach_totals
from souk.session import ensure_checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id = partition index << 33 | row index


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "_rank",
                partitions: int | None = None) -> DataFrame:
    """Add ``rank_col`` = 1..n following ``order``, which must be a total order.

    Ties in ``order`` get distinct but arbitrary ranks, so include a unique
    key as the last sort column.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
                .withColumn("_mid", F.monotonically_increasing_id()))
    frozen = numbered.checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = frozen.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_count"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_count").over(running),
                                                F.lit(0)).alias("_offset"))
    ranked = frozen.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return ranked.withColumn(rank_col, F.col("_offset") + local + 1).drop(
        "_mid", "_part", "_offset")


def medians(values: DataFrame, key: str, value: str) -> DataFrame:
    """(key, median) of the non-NULL values of each key: the middle one, or the mean of two.

    Values are counted, dealt by range and counted on within each partition, so no
    task holds all distinct values of a key. A key with only NULL has a NULL median.
    ``values`` must have few keys: counts per key and partition are broadcast.
    """
    spark = values.sparkSession
    ensure_checkpoint_dir(spark)
    counted = values.groupBy(key, value).agg(F.count(value).alias("_n"))
    frozen = counted.repartitionByRange(
        int(spark.conf.get("spark.sql.shuffle.partitions")), key, value).withColumn(
        "_part", F.spark_partition_id()).checkpoint()
    held = frozen.groupBy(key, "_part").agg(F.sum("_n").alias("_held"))
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    held = held.select(key, "_part", F.coalesce(F.sum("_held").over(earlier), F.lit(0)).alias("_before"),
                       F.sum("_held").over(Window.partitionBy(key)).alias("_total"))
    up_to = F.sum("_n").over(Window.partitionBy(key, "_part").orderBy(value))
    placed = frozen.join(F.broadcast(held), [key, "_part"]).withColumn("_last", F.col("_before") + up_to)
    middle = placed.where("_last >= (_total + 1) div 2 and _last - _n < _total div 2 + 1")
    return middle.groupBy(key).agg(((F.min(value) + F.max(value)) / 2).alias("median"))


def tile_of_rank(rank: Column, n: Column, tiles: int = 5) -> Column:
    """The standard n-tile of rank r among n rows (the first n mod k tiles get one more row).

    With q = n div k and e = n mod k: tile = (r-1) div (q+1) + 1 when
    r <= e(q+1), else e + (r-1-e(q+1)) div q + 1.
    """
    q = F.floor(n / tiles)
    e = n - q * tiles
    big = e * (q + 1)
    first = F.floor((rank - 1) / (q + 1)) + 1
    rest = e + F.floor((rank - 1 - big) / q) + 1
    return F.when(rank <= big, first).otherwise(rest).cast("int")


def add_tiles(df: DataFrame, order: list[Column], tile_col: str, tiles: int = 5) -> DataFrame:
    """Add the ``tiles``-quantile of each row under ``order`` (exact, distributed)."""
    total = df.agg(F.count(F.lit(1)).alias("_n"))
    ranked = attach_totals(global_rank(df, order, "_r"), total)
    return ranked.withColumn(tile_col, tile_of_rank(F.col("_r"), F.col("_n"), tiles)).drop(
        "_r", "_n")


def add_tiles_together(df: DataFrame, id_col: str,
                       orders: dict[str, list[tuple[str, bool]]],
                       tiles: int = 5) -> DataFrame:
    """Several n-tiles of the same rows in one distributed sort.

    ``orders`` maps an output column to its sort: a list of (numeric column,
    ascending) pairs, always followed by ``id_col`` ascending, which must be
    unique. Keys must not be NULL. Each row is emitted once per order with a
    uniform sort key (descending numbers are negated), all copies are ranked
    by (order, key, id) in one ``global_rank``, and the ranks are folded back
    to one row per id with a grouped aggregation. The first copy carries the
    row's other columns, so ``df`` is computed once.
    """
    names = list(orders)
    width = max(len(spec) for spec in orders.values())
    payload = [c for c in df.columns if c != id_col]
    source = df.select(F.col(id_col).alias("_id"), *payload, F.explode(F.sequence(
        F.lit(0), F.lit(len(names) - 1))).alias("_which"))
    keys = []
    for j in range(width):
        key = F.lit(0.0)
        for i, name in reversed(list(enumerate(names))):
            spec = orders[name]
            if j < len(spec):
                c, asc = spec[j]
                value = F.col(c).cast("double") if asc else -F.col(c).cast("double")
                key = F.when(F.col("_which") == i, value).otherwise(key)
        keys.append(key.alias(f"_k{j}"))
    carried = [F.when(F.col("_which") == 0, F.col(c)).alias(c) for c in payload]
    stacked = source.select("_which", *keys, "_id", *carried)
    order = [F.col("_which").asc()] + [F.col(f"_k{j}").asc() for j in range(width)] + [
        F.col("_id").asc_nulls_first()]
    ranked = global_rank(stacked, order, "_r")
    total = ranked.agg((F.count(F.lit(1)) / len(names)).cast("long").alias("_n"))
    within = attach_totals(ranked, total).withColumn(
        "_r", F.col("_r") - F.col("_which") * F.col("_n"))
    tiled = within.withColumn("_tile", tile_of_rank(F.col("_r"), F.col("_n"), tiles))
    folded = tiled.groupBy("_id").agg(
        *[F.max(F.col(c)).alias(c) for c in payload],
        *[F.max(F.when(F.col("_which") == i, F.col("_tile"))).alias(name)
          for i, name in enumerate(names)])
    return folded.withColumnRenamed("_id", id_col).select(id_col, *payload, *names)
