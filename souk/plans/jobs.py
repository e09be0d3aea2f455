"""Jobs around the low-review model: write its results, score orders that have no review yet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.learning import models
from souk.learning.evaluation import classification_metrics


def low_review_model_run(trained: models.TrainedModels, out_dir: str) -> DataFrame:
    """Choose between both trained models and write predictions, importances and metrics.

    Returns one row of rounded test metrics per model.
    """
    best, _ = trained.best()
    models.low_review_predictions(trained).write.mode("overwrite").parquet(f"{out_dir}/predictions")
    records = models.metrics_records(trained)
    records.write.mode("overwrite").json(f"{out_dir}/metrics")
    spark = records.sparkSession
    importance = models.feature_importance(trained, spark)
    kind = ("random_forest_feature_importance" if best == models.FOREST
            else "absolute_logistic_regression_coefficient")
    importance.where(F.col("importance_type") == kind).write.mode("overwrite").parquet(
        f"{out_dir}/feature_importance")
    rows = []
    for name in models.MODEL_ORDER:
        m = classification_metrics(trained.scored_set(name)).first()
        auc = trained.auc(name)
        rows.append((name, m["accuracy"], m["precision"], m["recall"], m["f1_score"], auc))
    out = spark.createDataFrame(rows, "model_name string, accuracy double, precision double, "
                                      "recall double, f1_score double, _auc double")
    return out.select("model_name", "accuracy", "precision", "recall", "f1_score",
                      F.round("_auc", 4).alias("roc_auc"))


def unreviewed_order_risk(trained: models.TrainedModels, waiting: DataFrame, out_dir: str) -> DataFrame:
    """Score orders without a review and write them, riskiest first, replacing earlier output.

    ``waiting`` has the feature columns of the model table, a row per order row to score.
    """
    risk = F.col("low_review_probability")
    scored = trained.score(waiting).select("order_id", risk, (risk >= 0.5).cast("int").alias("predicted_low_review"))
    riskiest = [F.desc("low_review_probability"), F.asc("order_id")]
    scored.orderBy(*riskiest).write.mode("overwrite").parquet(out_dir)
    return waiting.sparkSession.read.schema(scored.schema).parquet(out_dir).orderBy(*riskiest)
