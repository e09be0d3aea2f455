"""Metrics, split, preprocessing and models of the low-review pipeline."""

from __future__ import annotations

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from souk import queries as q
from souk.learning import features
from souk.marketplace import Marketplace
from tests.conftest import tables
from tests.fixtures import edge_case_rows, write_raw_tables


def _scored(spark, rows):
    return spark.createDataFrame(rows, "actual int, predicted int, score double")


def _matrix_rows(tn, fp, fn, tp):
    return ([(0, 0, 0.0)] * tn + [(0, 1, 1.0)] * fp + [(1, 0, 0.0)] * fn + [(1, 1, 1.0)] * tp)


def test_split_sizes_and_repeatability(spark):
    ds = q.low_review_dataset(spark, tables("sf0.001"))
    n = ds.count()
    pos = ds.where(F.col("is_low_review") == 1).count()
    a = features.stratified_split(ds.repartition(3))
    b = features.stratified_split(ds.repartition(5))
    test_a = a.where(F.col("split") == "test")
    assert test_a.count() == -(-n * 2 // 10)
    assert abs(test_a.where(F.col("is_low_review") == 1).count() - 0.2 * pos) <= 1
    key = ["order_id", "is_low_review", "split"]
    assert sorted(map(tuple, a.select(key).collect())) == sorted(map(tuple, b.select(key).collect()))


def test_exact_median_and_population_deviation(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4]], "purchase_month double")
    for c in features.NUMERIC_FEATURES[1:]:
        df = df.withColumn(c, F.lit(1.0))
    for c in features.CATEGORICAL_FEATURES:
        df = df.withColumn(c, F.lit("x"))
    fitted = features.fit_features(df)
    assert fitted.medians["purchase_month"] == 2.5
    assert abs(fitted.stds["purchase_month"] - 1.118034) < 1e-6
    assert fitted.stds["delivery_time_days"] == 0.0


# ------------------------------------------------ stored models and what follows from them

def _auc(pairs):
    pos, neg = [s for a, s in pairs if a == 1], [s for a, s in pairs if a == 0]
    return sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))


def test_assembled_features_are_scaled_and_encoded(spark):
    d = tables("odd")
    rows = np.array([r["features"] for r in q.assemble_features(spark, d).collect()])
    numerics = rows[:, :len(features.NUMERIC_FEATURES)]
    assert np.allclose(numerics.mean(axis=0), 0, atol=1e-6)
    assert np.all(np.isclose(numerics.std(axis=0), 1, atol=1e-6) | np.isclose(numerics.std(axis=0), 0))
    categories = rows[:, len(features.NUMERIC_FEATURES):]
    assert set(np.unique(categories)) == {0.0, 1.0} and np.all(categories.sum(axis=1) == 2)


def test_statistics_build_the_model_table_once(spark, monkeypatch):
    built = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(state):
        built.add(1)
        return state

    rows = spark.createDataFrame([("SP", "toys"), ("RJ", None), ("SP", "toys")], features.CATEGORICAL_FEATURES)
    numbers = [F.length(counted("customer_state")).cast("double").alias(features.NUMERIC_FEATURES[0]),
               *[F.lit(1.0).alias(c) for c in features.NUMERIC_FEATURES[1:]]]
    monkeypatch.setattr(q, "low_review_dataset", lambda spark, tables_dir: rows.select(
        counted("customer_state").alias("customer_state"), "main_product_category", *numbers))
    assert [r.indicator for r in q.one_hot_encode(spark, "").collect()] == [
        "customer_state_RJ", "customer_state_SP", "main_product_category_toys"]
    assert built.value == 3
    assert q.standard_scale(spark, "").first()["mean"] == 2.0
    assert built.value == 6


def test_model_table_joins_customers_once_and_counts_repeated_orders(spark, scratch_dir):
    # Made-up rows: an order with two statuses, a customer and a seller that are listed twice.
    rows = edge_case_rows()
    rows["order_headers"].append(("o1", "c1", "shipped", *rows["order_headers"][0][3:]))
    rows["customers"].append(("c2", "u1", "01001", "Santos", "sp"))
    rows["sellers"] = [("s1", "01001", "Sao Paulo", "sp"), ("s1", "01002", "Santos", "sp")]
    rows["payments"] = [("o1", 1, "boleto", 1, "0.10"), ("o1", 2, "boleto", 4, "0.20"), ("o2", 1, "boleto", 2, "9.90")]
    d = write_raw_tables(spark, scratch_dir, rows)
    table, m = q.low_review_dataset(spark, d), Marketplace(spark, d)
    plan = table._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Relation" in line and "customer_unique_id" in line for line in plan.splitlines()) == 1

    by_facts = table.select("order_id").join(features.order_basket_features(m.fact_items), "order_id", "left").join(
        features.order_payment_features(m.fact_payments), "order_id", "left")
    found = table.select(*by_facts.columns).collect()
    assert sorted(map(str, found)) == sorted(map(str, by_facts.collect()))
    assert {r.order_id: r.total_items for r in found} == {"o1": 8, "o2": 8, "o4": None}


def test_indicators_take_one_expression_however_many_categories(spark):
    names = [f"cat{i:03d}" for i in range(300)]
    numbers = dict.fromkeys(features.NUMERIC_FEATURES, 1.0)
    fitted = features.FittedFeatures(numbers, numbers, numbers, {"customer_state": "SP", "main_product_category": None},
                                     {"customer_state": ["RJ", "SP"], "main_product_category": names})
    row = spark.createDataFrame([(*[3.0] * len(numbers), None, "cat007")], ", ".join(
        [*(f"{c} double" for c in numbers), *(f"{c} string" for c in features.CATEGORICAL_FEATURES)]))
    encoded = fitted.transform(row, [])
    assert encoded.first()["features"] == [2.0] * len(numbers) + [0.0, 1.0] + [float(n == "cat007") for n in names]
    assert encoded._jdf.queryExecution().optimizedPlan().toString().count("CASE WHEN") == 2
