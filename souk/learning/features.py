"""Model table and its preprocessing.

The preprocessing statistics are exact: medians come from value counts ranked
across the cluster, modes are Spark's mode aggregate over the few category
values, and the deviation is the population one. Only these statistics reach the driver; the feature
vector itself is built by JVM expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.operators.ranking import global_rank, medians
from souk.operators.totals import attach_totals
from souk.plans.analyses import delivered

NUMERIC_FEATURES = [
    "purchase_month", "delivery_time_days", "estimated_delivery_time_days",
    "delivery_delay_days", "is_late_delivery", "is_on_time_delivery", "total_revenue",
    "total_freight", "total_order_value", "order_total_items", "distinct_products",
    "total_items", "avg_item_price", "avg_freight_value", "item_revenue", "freight_revenue",
    "total_payment_value", "avg_payment_installments", "used_installment_payment"]
CATEGORICAL_FEATURES = ["customer_state", "main_product_category"]
LABEL = "is_low_review"


def _exact_mean(total: Column, n: Column) -> Column:
    return total.cast("double") / n


def _payment_sums(payments: DataFrame) -> DataFrame:
    return payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("_value"), F.sum("payment_installments").alias("_inst"),
        F.count("payment_installments").alias("_inst_n"),
        F.max("is_installment_payment").alias("_plan"))


def _payment_features(times: Column) -> list[Column]:
    """The features of ``_payment_sums`` when every payment counts ``times`` times."""
    return [(F.col("_value") * times).cast("double").alias("total_payment_value"),
            _exact_mean(F.col("_inst") * times, F.col("_inst_n") * times).alias(
                "avg_payment_installments"),
            F.col("_plan").cast("int").alias("used_installment_payment")]


def order_payment_features(fact_payments: DataFrame) -> DataFrame:
    """Per order: total paid (exact sum), mean instalments, any instalment plan used."""
    return _payment_sums(fact_payments).select("order_id", *_payment_features(F.lit(1)))


def _basket_sums(items: DataFrame) -> DataFrame:
    return items.groupBy("order_id").agg(
        F.max("product_category_name_english").alias("main_product_category"),
        F.countDistinct("product_id").alias("_products"), F.count(F.lit(1)).alias("_items"),
        F.sum("price").alias("_price"), F.count("price").alias("_price_n"),
        F.sum("freight_value").alias("_freight"), F.count("freight_value").alias("_freight_n"))


def _basket_features(times: Column) -> list[Column]:
    """The features of ``_basket_sums`` when every item counts ``times`` times."""
    price, freight = F.col("_price") * times, F.col("_freight") * times
    return [F.col("main_product_category"),
            F.col("_products").cast("bigint").alias("distinct_products"),
            (F.col("_items") * times).cast("bigint").alias("total_items"),
            _exact_mean(price, F.col("_price_n") * times).alias("avg_item_price"),
            _exact_mean(freight, F.col("_freight_n") * times).alias("avg_freight_value"),
            price.cast("double").alias("item_revenue"),
            freight.cast("double").alias("freight_revenue")]


def order_basket_features(fact_items: DataFrame) -> DataFrame:
    """Per order: alphabetically last category, distinct products, items, price and freight.

    main_product_category is the largest English category name in binary
    order, not the most common one.
    """
    return _basket_sums(fact_items).select("order_id", *_basket_features(F.lit(1)))


def order_features(fact_orders: DataFrame, wanted: Column, items: DataFrame,
                   payments: DataFrame) -> DataFrame:
    """The ``wanted`` delivered rows of fact_orders with their delivery, basket and payment features.

    ``items`` are clean items with their product's category, ``payments`` clean payments. The item
    and payment facts repeat them for every row that fact_orders has of their order. Here these
    rows are counted instead, so orders and customers are joined once and not for each fact.
    """
    times = F.count(F.lit(1)).over(Window.partitionBy("order_id"))
    base = fact_orders.select(
        "order_id", "customer_state", "order_status", "purchase_month", "delivery_time_days",
        "estimated_delivery_time_days", "delivery_delay_days", "is_late_delivery",
        "is_on_time_delivery", F.col("total_revenue").cast("double"),
        F.col("total_freight").cast("double"), F.col("total_order_value").cast("double"),
        F.col("total_items").alias("order_total_items"), "review_score", LABEL)
    joined = (delivered(base.withColumn("_times", times)).where(wanted)
              .join(_basket_sums(items), "order_id", "left")
              .join(_payment_sums(payments), "order_id", "left"))
    return joined.select(*base.columns, *_basket_features(F.col("_times")),
                         *_payment_features(F.col("_times")))


def low_review_dataset(fact_orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Delivered, reviewed orders with delivery, basket and payment features and the label.

    Features include the actual delivery, so the model applies once an order
    has arrived. An order with two fact rows appears twice. See ``order_features``.
    """
    reviewed = F.col("review_score").isNotNull() & F.col(LABEL).isNotNull()
    return order_features(fact_orders, reviewed, items, payments)


def unreviewed_orders(fact_orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """The same features for delivered orders that have no review score yet."""
    return order_features(fact_orders, F.col("review_score").isNull(), items, payments)


def label_balance(dataset: DataFrame) -> DataFrame:
    """Rows, positives, positive rate and balanced class weights n / (2 n_class)."""
    agg = dataset.agg(F.count(F.lit(1)).alias("total_orders"),
                      F.count(F.when(F.col(LABEL) == 1, 1)).alias("low_review_orders"),
                      F.count(F.when(F.col(LABEL) == 0, 1)).alias("_neg"))
    n = F.col("total_orders").cast("double")
    return agg.select(
        "total_orders", "low_review_orders",
        F.when(F.col("total_orders") > 0, F.col("low_review_orders") / n).alias(
            "low_review_rate"),
        F.when(F.col("_neg") > 0, n / (2 * F.col("_neg"))).alias("weight_negative"),
        F.when(F.col("low_review_orders") > 0, n / (2 * F.col("low_review_orders"))).alias(
            "weight_positive"))


def with_class_weight(df: DataFrame, weight_col: str = "weight") -> DataFrame:
    """Attach the balanced class weight of each row's label (weights from ``df`` itself)."""
    weights = label_balance(df).select("weight_negative", "weight_positive")
    return attach_totals(df, weights).withColumn(
        weight_col, F.when(F.col(LABEL) == 1, F.col("weight_positive"))
        .otherwise(F.col("weight_negative"))).drop("weight_negative", "weight_positive")


def _test_allocation(counts: dict[int, int], test_fraction: float) -> dict[int, int]:
    """Test rows per label: ceil(f n) in total, shared by largest remainder."""
    import math
    n = sum(counts.values())
    n_test = math.ceil(test_fraction * n)
    exact = {c: test_fraction * k for c, k in counts.items()}
    alloc = {c: math.floor(v) for c, v in exact.items()}
    spare = n_test - sum(alloc.values())
    order = sorted(counts, key=lambda c: (-(exact[c] - alloc[c]), -counts[c], c))
    for c in order[:max(spare, 0)]:
        alloc[c] += 1
    return alloc


def stratified_split(dataset: DataFrame, test_fraction: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """Repeatable train/test split that keeps each label's share.

    Within each label, rows are ranked by a seeded hash of order_id (ties by
    a hash of the whole row); the first share of each label is 'test'. The
    ranks come from a distributed global rank, so the split depends on the
    seed and the data only, never on partitioning. Returns the dataset rows
    with a ``split`` column.
    """
    counts = {int(r[LABEL]): int(r["n"]) for r in
              dataset.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n")).collect()}
    alloc = _test_allocation(counts, test_fraction)
    start, offset = {}, 0
    for label in sorted(counts):
        start[label] = offset
        offset += counts[label]
    row_hash = F.xxhash64(*[F.col(c) for c in dataset.columns])
    keyed = dataset.withColumn("_h", F.xxhash64(F.lit(seed), F.col("order_id")))
    ranked = global_rank(keyed.withColumn("_row", row_hash),
                         [F.col(LABEL).asc(), F.col("_h").asc(),
                          F.col("order_id").asc_nulls_first(), F.col("_row").asc()], "_r")
    label_start = F.lit(0)
    label_test = F.lit(0)
    for label in sorted(counts):
        label_start = F.when(F.col(LABEL) == label, F.lit(start[label])).otherwise(label_start)
        label_test = F.when(F.col(LABEL) == label, F.lit(alloc[label])).otherwise(label_test)
    in_test = (F.col("_r") - label_start) <= label_test
    return ranked.withColumn("split", F.when(in_test, "test").otherwise("train")).drop(
        "_h", "_row", "_r")


@dataclass
class FittedFeatures:
    """Preprocessing statistics fitted on training rows."""

    medians: dict[str, float | None]
    means: dict[str, float]
    stds: dict[str, float]
    modes: dict[str, str | None]
    vocab: dict[str, list[str]]

    @property
    def names(self) -> list[str]:
        """Encoded feature names: numerics, then '<column>_<value>' indicators."""
        return NUMERIC_FEATURES + [f"{c}_{v}" for c in CATEGORICAL_FEATURES
                                   for v in self.vocab[c]]

    @property
    def indicators(self) -> list[range]:
        """Places of each category's indicators among the encoded features; a row has one of them at most."""
        places, start = [], len(NUMERIC_FEATURES)
        for c in CATEGORICAL_FEATURES:
            places.append(range(start, start + len(self.vocab[c])))
            start += len(self.vocab[c])
        return places

    def imputed(self, col: str) -> Column:
        med = self.medians[col]
        c = F.col(col).cast("double")
        return c if med is None else F.coalesce(c, F.lit(med))

    def _scaled(self, col: str) -> Column:
        if not self.stds[col]:
            return F.lit(0.0)
        return F.coalesce((self.imputed(col) - F.lit(self.means[col])) / F.lit(self.stds[col]), F.lit(0.0))

    def _indicators(self, col: str) -> Column:
        """An array with 1.0 at the place of the row's value; one expression, however many values there are."""
        filled = F.col(col) if self.modes[col] is None else F.coalesce(F.col(col), F.lit(self.modes[col]))
        values = F.array(*[F.lit(v) for v in self.vocab[col]]).cast("array<string>")
        return F.transform(values, lambda v: F.when(filled == v, 1.0).otherwise(0.0))

    def transform(self, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
        """Rows of ``df`` with ``features`` (array<double>) in ``names`` order."""
        keep = keep if keep is not None else ["order_id", LABEL]
        return df.select(*keep, F.concat(F.array(*[self._scaled(c) for c in NUMERIC_FEATURES]), *[
            self._indicators(c) for c in CATEGORICAL_FEATURES]).alias("features"))


def impute_median(dataset: DataFrame) -> DataFrame:
    """Exact median of each numeric feature (mean of the two middle values for even counts)."""
    pairs = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
             for c in NUMERIC_FEATURES]
    # One empty value per feature: those without any value are listed too, with a NULL median.
    listed = dataset.sparkSession.createDataFrame(
        [(c, None) for c in NUMERIC_FEATURES], "feature string, value double")
    return medians(dataset.select(F.inline(F.array(*pairs))).unionAll(listed), "feature", "value")


def impute_mode(dataset: DataFrame) -> DataFrame:
    """Most frequent non-NULL value of each categorical feature; ties to the smallest."""
    agg = dataset.agg(*[F.mode(c, True).alias(c) for c in CATEGORICAL_FEATURES])
    return _features_as_rows(agg, CATEGORICAL_FEATURES, "mode")


def _features_as_rows(one_row: DataFrame, cols: list[str], value: str) -> DataFrame:
    pairs = [F.struct(F.lit(c).alias("feature"), F.col(c).alias(value)) for c in cols]
    return one_row.select(F.inline(F.array(*pairs)))


def assemble_features(train: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """Encoded vectors of ``rows`` (default: ``train``) with preprocessing fitted on ``train``."""
    return fit_features(train).transform(train if rows is None else rows)


def _modes(train: DataFrame) -> dict[str, str | None]:
    return {r["feature"]: r["mode"] for r in impute_mode(train).collect()}


def _vocabulary(train: DataFrame, modes: dict[str, str | None]) -> dict[str, list[str]]:
    """Sorted values of each categorical feature once its gaps are filled."""
    pairs = [F.struct(F.lit(c).alias("feature"), F.coalesce(F.col(c), F.lit(modes[c])).alias("value"))
             for c in CATEGORICAL_FEATURES]
    found = train.select(F.inline(F.array(*pairs))).where("value is not null").distinct().collect()
    return {c: sorted(r["value"] for r in found if r["feature"] == c) for c in CATEGORICAL_FEATURES}


def _scales(train: DataFrame) -> FittedFeatures:
    """Medians, means and population deviations of ``train``; no categories."""
    fitted = FittedFeatures({r["feature"]: r["median"] for r in impute_median(train).collect()}, {}, {}, {}, {})
    moments = train.select(*[fitted.imputed(c).alias(c) for c in NUMERIC_FEATURES]).agg(
        *[F.avg(c).alias(f"mean_{c}") for c in NUMERIC_FEATURES],
        *[F.stddev_pop(c).alias(f"std_{c}") for c in NUMERIC_FEATURES]).first()
    fitted.means = {c: moments[f"mean_{c}"] or 0.0 for c in NUMERIC_FEATURES}
    fitted.stds = {c: moments[f"std_{c}"] or 0.0 for c in NUMERIC_FEATURES}
    return fitted


def fit_features(train: DataFrame) -> FittedFeatures:
    """Fit medians, means, population deviations, modes and vocabularies on ``train``."""
    fitted = _scales(train)
    fitted.modes = _modes(train)
    fitted.vocab = _vocabulary(train, fitted.modes)
    return fitted


def standard_scale(dataset: DataFrame, fitted: FittedFeatures | None = None) -> DataFrame:
    """Mean and population deviation of each median-imputed numeric feature."""
    fitted = fitted or _scales(dataset)
    spark = dataset.sparkSession
    return spark.createDataFrame(
        [(c, float(fitted.means[c]), float(fitted.stds[c])) for c in NUMERIC_FEATURES],
        "feature string, mean double, std double")


def one_hot_encode(dataset: DataFrame, fitted: FittedFeatures | None = None) -> DataFrame:
    """(feature, value, position, indicator) of every one-hot column."""
    vocab = fitted.vocab if fitted else _vocabulary(dataset, _modes(dataset))
    rows = [(c, v, i, f"{c}_{v}") for c in CATEGORICAL_FEATURES for i, v in enumerate(vocab[c])]
    return dataset.sparkSession.createDataFrame(
        rows, "feature string, value string, position int, indicator string")
