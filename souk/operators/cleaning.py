"""Table cleaners: raw extract in, typed clean table out.

Every cleaner first drops whole-row repeats of the raw rows, before any text
is touched, so rows that differ only in case or spacing both survive. Tables
that are joined are dealt by their join key for that: repeats share the key, and
the join then finds the rows in place instead of moving the table once more.
Orders are dealt by customer, whom they meet first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.functions import (day_span, fold_text, normalize_code, parse_int, parse_money,
                            parse_timestamp, parse_zip, strip_unicode)


def dedup_rows(df: DataFrame, key: str | None = None) -> DataFrame:
    """Drop rows that repeat another row exactly; NULLs compare equal.

    With ``key`` the result is partitioned by that column, ready for a join on it.
    A stream has to remember every row it has seen, so it keeps only a 256-bit
    digest of each. NULL, empty text and the borders of fields count in the digest.
    """
    if not df.isStreaming:
        return (df.repartition(key) if key else df).dropDuplicates()
    fields = F.to_json(F.array(*[F.col(c).cast("string") for c in df.columns]))
    return df.withColumn("_digest", F.sha2(fields, 256)).dropDuplicates(["_digest"]).drop("_digest")


def _flag(cond: Column) -> Column:
    # A comparison with NULL is not true, so it gives 0.
    return F.when(cond, 1).otherwise(0)


def clean_customers(raw: DataFrame) -> DataFrame:
    """Customers: fold city text, upper-case state, parse the zip prefix."""
    return dedup_rows(raw.select("customer_id", "customer_unique_id",
                                 "customer_zip_code_prefix", "customer_city",
                                 "customer_state"), "customer_id").select(
        "customer_id", "customer_unique_id",
        parse_zip("customer_zip_code_prefix").alias("customer_zip_code_prefix"),
        fold_text("customer_city").alias("customer_city"),
        normalize_code("customer_state", "upper").alias("customer_state"))


def clean_sellers(raw: DataFrame) -> DataFrame:
    """Sellers: the same normalisation as customers."""
    return dedup_rows(raw.select("seller_id", "seller_zip_code_prefix", "seller_city",
                                 "seller_state")).select(
        "seller_id",
        parse_zip("seller_zip_code_prefix").alias("seller_zip_code_prefix"),
        fold_text("seller_city").alias("seller_city"),
        normalize_code("seller_state", "upper").alias("seller_state"))


def delivery_features(orders: DataFrame) -> DataFrame:
    """Day spans (floored), delivered flag and late / on-time flags.

    A delivered order without a delivery date is neither late nor on time.
    """
    delay = F.col("delivery_delay_days")
    delivered = F.col("is_delivered")
    return (orders
            .withColumn("delivery_time_days",
                        day_span("order_purchase_timestamp", "order_delivered_customer_date"))
            .withColumn("estimated_delivery_time_days",
                        day_span("order_purchase_timestamp", "order_estimated_delivery_date"))
            .withColumn("delivery_delay_days",
                        day_span("order_estimated_delivery_date",
                                 "order_delivered_customer_date"))
            .withColumn("is_delivered",
                        F.coalesce(F.col("order_status") == "delivered", F.lit(False)))
            .withColumn("is_late_delivery", _flag(delivered & (delay > 0)))
            .withColumn("is_on_time_delivery", _flag(delivered & (delay <= 0))))


def purchase_calendar(orders: DataFrame) -> DataFrame:
    """Purchase year, month and 'YYYY-MM'."""
    ts = F.col("order_purchase_timestamp")
    return (orders.withColumn("purchase_year", F.year(ts))
            .withColumn("purchase_month", F.month(ts))
            .withColumn("purchase_year_month", F.date_format(ts, "yyyy-MM")))


_ORDER_TIMES = ["order_purchase_timestamp", "order_approved_at",
                "order_delivered_carrier_date", "order_delivered_customer_date",
                "order_estimated_delivery_date"]


def clean_orders(raw: DataFrame) -> DataFrame:
    """Order headers: parse five timestamps, lower-case status, add spans, flags, calendar.

    No row is filtered, so an order re-sent with another status keeps both rows.
    """
    return clean_order_rows(dedup_rows(raw.select("order_id", "customer_id", "order_status",
                                                  *_ORDER_TIMES), "customer_id"))


def clean_order_rows(base: DataFrame) -> DataFrame:
    """``clean_orders`` without the repeat removal, row by row."""
    typed = base.select("order_id", "customer_id",
                        normalize_code("order_status", "lower").alias("order_status"),
                        *[parse_timestamp(c).alias(c) for c in _ORDER_TIMES])
    return purchase_calendar(delivery_features(typed))


def clean_order_items(raw: DataFrame) -> DataFrame:
    """Items: keep rows whose price and freight parse and are >= 0; add total and freight share.

    freight_percentage is freight / price as a fraction, NULL at price 0.
    """
    return clean_item_rows(dedup_rows(raw.select(
        "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price",
        "freight_value"), "order_id"))


def clean_item_rows(base: DataFrame) -> DataFrame:
    """``clean_order_items`` without the repeat removal, row by row."""
    typed = base.select("order_id", "order_item_id", "product_id", "seller_id",
                        parse_timestamp("shipping_limit_date").alias("shipping_limit_date"),
                        parse_money("price").alias("price"),
                        parse_money("freight_value").alias("freight_value"))
    kept = typed.where((F.col("price") >= 0) & (F.col("freight_value") >= 0))
    return (kept
            .withColumn("item_total_value",
                        (F.col("price") + F.col("freight_value")).cast("decimal(18,2)"))
            .withColumn("freight_percentage",
                        F.when(F.col("price") != 0,
                               F.col("freight_value").cast("double")
                               / F.col("price").cast("double"))))


def clean_payments(raw: DataFrame) -> DataFrame:
    """Payments: lower-case type, keep non-NULL values >= 0, flag instalment plans."""
    return clean_payment_rows(dedup_rows(raw.select(
        "order_id", "payment_sequential", "payment_type", "payment_installments",
        "payment_value"), "order_id"))


def clean_payment_rows(base: DataFrame) -> DataFrame:
    """``clean_payments`` without the repeat removal, row by row."""
    typed = base.select("order_id", "payment_sequential",
                        normalize_code("payment_type", "lower").alias("payment_type"),
                        "payment_installments",
                        parse_money("payment_value").alias("payment_value"))
    return (typed.where(F.col("payment_value") >= 0)
            .withColumn("is_installment_payment", _flag(F.col("payment_installments") > 1)))


def clean_reviews(raw: DataFrame) -> DataFrame:
    """Reviews: parse score and dates, blank-fill and strip comments, add three flags.

    No range check on the score, so 0 and 6 stay; the comment flag ignores the title.
    """
    base = dedup_rows(raw.select("review_id", "order_id", "review_score",
                                 "review_comment_title", "review_comment_message",
                                 "review_creation_date", "review_answer_timestamp"), "order_id")
    score = F.col("review_score")
    typed = base.select(
        "review_id", "order_id", parse_int("review_score").alias("review_score"),
        strip_unicode(F.coalesce("review_comment_title", F.lit(""))).alias(
            "review_comment_title"),
        strip_unicode(F.coalesce("review_comment_message", F.lit(""))).alias(
            "review_comment_message"),
        parse_timestamp("review_creation_date").alias("review_creation_date"),
        parse_timestamp("review_answer_timestamp").alias("review_answer_timestamp"))
    return (typed
            .withColumn("has_review_comment",
                        _flag(F.length("review_comment_message") > 0))
            .withColumn("is_low_review", _flag(score <= 2))
            .withColumn("is_high_review", _flag(score >= 4)))


def clean_product_categories(raw: DataFrame) -> DataFrame:
    """Category lookup: strip and lower both names; spaces for '_' in the English one."""
    base = dedup_rows(raw.select("product_category_name", "product_category_name_english"))
    return base.select(
        normalize_code("product_category_name", "lower").alias("product_category_name"),
        F.replace(normalize_code("product_category_name_english", "lower"),
                  F.lit("_"), F.lit(" ")).alias("product_category_name_english"))


_PRODUCT_MEASURES = ["product_name_lenght", "product_description_lenght", "product_photos_qty",
                     "product_weight_g", "product_length_cm", "product_height_cm",
                     "product_width_cm"]


def clean_products(raw: DataFrame, categories: DataFrame) -> DataFrame:
    """Products: default and normalise the category, attach its English name, add volume.

    ``categories`` is the cleaned lookup. It is a fixed-size translation list,
    so it is broadcast; a name listed twice there yields one row per match.
    """
    base = dedup_rows(raw.select("product_id", "product_category_name", *_PRODUCT_MEASURES), "product_id")
    typed = base.select(
        "product_id",
        normalize_code(F.coalesce("product_category_name", F.lit("unknown")),
                       "lower").alias("product_category_name"),
        *_PRODUCT_MEASURES)
    lookup = F.broadcast(categories.select("product_category_name",
                                           "product_category_name_english"))
    joined = typed.join(lookup, "product_category_name", "left")
    return joined.select(
        "product_id", "product_category_name", *_PRODUCT_MEASURES,
        F.coalesce("product_category_name_english", F.lit("unknown")).alias(
            "product_category_name_english"),
        (F.col("product_length_cm") * F.col("product_height_cm")
         * F.col("product_width_cm")).alias("product_volume_cm3"))


def clean_geolocation(raw: DataFrame) -> DataFrame:
    """One mean point per (zip prefix, folded city, state); rows with a NULL key dropped."""
    base = dedup_rows(raw.select("geolocation_zip_code_prefix", "geolocation_lat",
                                 "geolocation_lng", "geolocation_city", "geolocation_state"))
    keys = ["geolocation_zip_code_prefix", "geolocation_city", "geolocation_state"]
    typed = base.select(
        parse_zip("geolocation_zip_code_prefix").alias("geolocation_zip_code_prefix"),
        fold_text("geolocation_city").alias("geolocation_city"),
        normalize_code("geolocation_state", "upper").alias("geolocation_state"),
        "geolocation_lat", "geolocation_lng")
    return (typed.dropna(subset=keys).groupBy(*keys)
            .agg(F.avg("geolocation_lat").alias("geolocation_lat"),
                 F.avg("geolocation_lng").alias("geolocation_lng")))


def clean_all(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Clean the nine raw tables; keys are the clean table names."""
    categories = clean_product_categories(raw["product_categories"])
    return {
        "customers": clean_customers(raw["customers"]),
        "sellers": clean_sellers(raw["sellers"]),
        "orders": clean_orders(raw["order_headers"]),
        "order_items": clean_order_items(raw["order_items"]),
        "payments": clean_payments(raw["payments"]),
        "reviews": clean_reviews(raw["reviews"]),
        "product_categories": categories,
        "products": clean_products(raw["products"], categories),
        "geolocation": clean_geolocation(raw["geolocation"]),
    }
