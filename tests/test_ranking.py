"""Distributed ranks and tiles agree with the single-partition window functions."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from souk.operators.ranking import add_tiles, global_rank, medians


def test_tiles_equal_ntile_for_small_sizes(spark):
    for n in [1, 2, 3, 4, 5, 6, 7, 11, 24, 25, 26, 99]:
        df = spark.range(n).withColumn("v", (F.col("id") * 7919) % 13)
        mine = add_tiles(df, [F.col("v").asc(), F.col("id").asc()], "t")
        ref = df.withColumn("t_ref", F.ntile(5).over(Window.orderBy("v", "id")))
        joined = mine.join(ref, "id")
        assert joined.where(F.col("t") != F.col("t_ref")).count() == 0, n


def test_seven_rows_give_known_quintiles(spark):
    df = spark.range(7)
    tiles = [r.t for r in add_tiles(df, [F.col("id").asc()], "t").orderBy("id").collect()]
    assert tiles == [1, 1, 2, 2, 3, 4, 5]


def test_rank_is_contiguous_and_independent_of_partitioning(spark):
    base = spark.range(1000).withColumn("k", (F.col("id") * 31) % 97)
    order = [F.col("k").desc(), F.col("id").asc()]
    a = global_rank(base.repartition(7), order, "r", partitions=5)
    b = global_rank(base.repartition(3), order, "r", partitions=11)
    ranks = sorted(r.r for r in a.collect())
    assert ranks == list(range(1, 1001))
    diff = a.join(b.withColumnRenamed("r", "r2"), ["id", "k"]).where(F.col("r") != F.col("r2"))
    assert diff.count() == 0


def test_hot_key_ties_still_rank_exactly(spark):
    # A third of the rows share one sort value; the unique id breaks the ties.
    df = spark.range(300).withColumn("v", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")))
    ranked = global_rank(df, [F.col("v").asc(), F.col("id").asc()], "r", partitions=8)
    ref = df.withColumn("r_ref", F.row_number().over(Window.orderBy("v", "id")))
    assert ranked.join(ref, ["id", "v"]).where(F.col("r") != F.col("r_ref")).count() == 0


def test_tiles_together_equal_separate_ntiles(spark):
    from souk.operators.ranking import add_tiles_together
    df = spark.range(137).select(F.col("id").cast("string").alias("pid"),
                                 ((F.col("id") * 7) % 11).alias("a"),
                                 ((F.col("id") * 5) % 3).cast("double").alias("b"))
    got = add_tiles_together(df, "pid", {"t_a_desc": [("a", False)],
                                         "t_ab": [("a", True), ("b", True)]})
    ref = (df.withColumn("r1", F.ntile(5).over(Window.orderBy(F.desc("a"), "pid")))
           .withColumn("r2", F.ntile(5).over(Window.orderBy("a", "b", "pid"))))
    joined = got.join(ref, "pid")
    assert joined.count() == 137
    bad = joined.where((F.col("t_a_desc") != F.col("r1")) | (F.col("t_ab") != F.col("r2")))
    assert bad.count() == 0


def test_medians_of_even_odd_tied_and_missing_values(spark):
    rows = [("even", v) for v in (4.0, 1.0, 3.0, 2.0, None)] + [("odd", v) for v in (9.0, 7.0, 8.0)]
    rows += [("tied", 5.0)] * 7 + [("tied", float(v)) for v in range(6, 12)] + [("none", None)]
    got = {r.k: r.median for r in medians(spark.createDataFrame(rows, "k string, v double"), "k", "v").collect()}
    assert got == {"even": 2.5, "odd": 8.0, "tied": 5.0, "none": None}


def test_medians_equal_the_exact_aggregate(spark):
    df = spark.range(5000).select((F.col("id") % 3).alias("k"), ((F.col("id") * 7919) % 1013 / 8).alias("v"))
    got = {r.k: r.median for r in medians(df, "k", "v").collect()}
    assert got == {r.k: r.m for r in df.groupBy("k").agg(F.median("v").alias("m")).collect()}
