"""Toxicity grades on held-out documents, and the fit on rows with known thresholds."""

import numpy as np
from pyspark.sql import functions as F

from souk.llm.toxicity import SeverityModel, fit_severity, grade_toxicity, train_severity
from tests.conftest import tables


def test_fit_orders_the_grades():
    rng = np.random.default_rng(4)
    x = rng.poisson(1.0, (4000, 3)).astype(float)
    noise = rng.logistic(size=4000)
    grades = np.digitize(x @ [2.0, 1.0, 0.0] + noise, [2.0, 5.0])
    weights, cuts = fit_severity(x, grades)
    assert np.allclose(weights, [2, 1, 0], atol=0.3) and np.allclose(cuts, [2, 5], atol=0.5)
    chance = SeverityModel(np.zeros(3, np.uint64), weights, cuts).chances(x)
    assert (chance[:, 0] > chance[:, 1]).all()


def test_held_out_documents(spark):
    docs = spark.read.parquet(f"{tables('sf0.1')}/documents.parquet")
    labels = spark.read.parquet(f"{tables('sf0.1')}/labels.parquet")
    held = F.col("doc_id") % 4 == 0
    model = train_severity(docs.where(~held), labels)
    graded = grade_toxicity(docs.where(held), model).join(labels, "doc_id")
    hits = dict(((r["toxic"], r["said"]), r["count"]) for r in graded.groupBy(
        "toxic", F.col("toxicity.toxic").alias("said")).count().collect())
    assert hits[1, True] / (hits[1, True] + hits.get((1, False), 0)) > 0.85
    assert hits.get((0, True), 0) / (hits[0, False] + hits.get((0, True), 0)) < 0.01


def test_odd_rows_and_no_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "a " * 200000), (3, "b")], "doc_id int, text string")
    docs = docs.withColumn("toxicity", F.lit(1))
    for labels in ([], [(1, 1, 1), (2, 1, 0), (3, None, None), (None, 1, 1)]):
        model = train_severity(docs, spark.createDataFrame(labels, "doc_id int, quality int, toxic int"))
        rows = grade_toxicity(docs, model).collect()
        assert len(rows) == 4 and not any(r["toxicity"]["toxic"] for r in rows if r["doc_id"] == 3)
    assert grade_toxicity(docs.limit(0), model).count() == 0
