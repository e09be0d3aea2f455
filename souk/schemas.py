"""Declared schemas of the raw extracts and of the clean tables.

Raw text columns arrive as strings because some values do not parse; the
clean schemas are what the cleaning functions produce. Nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(18, 2)
DATE = T.DateType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Raw extracts, by table name.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "order_headers": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", S), ("order_approved_at", S),
        ("order_delivered_carrier_date", S), ("order_delivered_customer_date", S),
        ("order_estimated_delivery_date", S)),
    "customers": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
        ("customer_city", S), ("customer_state", S)),
    "order_items": _schema(
        ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", S), ("price", S), ("freight_value", S)),
    "payments": _schema(
        ("order_id", S), ("payment_sequential", I), ("payment_type", S),
        ("payment_installments", I), ("payment_value", S)),
    "reviews": _schema(
        ("review_id", S), ("order_id", S), ("review_score", S), ("review_comment_title", S),
        ("review_comment_message", S), ("review_creation_date", S),
        ("review_answer_timestamp", S)),
    "products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_name_lenght", I),
        ("product_description_lenght", I), ("product_photos_qty", I),
        ("product_weight_g", D), ("product_length_cm", D), ("product_height_cm", D),
        ("product_width_cm", D)),
    "product_categories": _schema(
        ("product_category_name", S), ("product_category_name_english", S)),
    "sellers": _schema(
        ("seller_id", S), ("seller_zip_code_prefix", S), ("seller_city", S),
        ("seller_state", S)),
    "geolocation": _schema(
        ("geolocation_zip_code_prefix", S), ("geolocation_lat", D), ("geolocation_lng", D),
        ("geolocation_city", S), ("geolocation_state", S)),
}

# The nine raw inputs in the order the source check reports them.
EXPECTED_SOURCES = ["customers", "geolocation", "order_items", "payments", "reviews",
                    "order_headers", "products", "sellers", "product_categories"]

# Clean tables, by the name the cleaning job writes them under.
CLEAN_SCHEMAS: dict[str, T.StructType] = {
    "customers": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", L),
        ("customer_city", S), ("customer_state", S)),
    "sellers": _schema(
        ("seller_id", S), ("seller_zip_code_prefix", L), ("seller_city", S),
        ("seller_state", S)),
    "orders": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", TS), ("order_approved_at", TS),
        ("order_delivered_carrier_date", TS), ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS), ("delivery_time_days", I),
        ("estimated_delivery_time_days", I), ("delivery_delay_days", I),
        ("is_delivered", B), ("is_late_delivery", I), ("is_on_time_delivery", I),
        ("purchase_year", I), ("purchase_month", I), ("purchase_year_month", S)),
    "order_items": _schema(
        ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", TS), ("price", MONEY), ("freight_value", MONEY),
        ("item_total_value", MONEY), ("freight_percentage", D)),
    "payments": _schema(
        ("order_id", S), ("payment_sequential", I), ("payment_type", S),
        ("payment_installments", I), ("payment_value", MONEY),
        ("is_installment_payment", I)),
    "reviews": _schema(
        ("review_id", S), ("order_id", S), ("review_score", I), ("review_comment_title", S),
        ("review_comment_message", S), ("review_creation_date", TS),
        ("review_answer_timestamp", TS), ("has_review_comment", I), ("is_low_review", I),
        ("is_high_review", I)),
    "product_categories": _schema(
        ("product_category_name", S), ("product_category_name_english", S)),
    "products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_name_lenght", I),
        ("product_description_lenght", I), ("product_photos_qty", I),
        ("product_weight_g", D), ("product_length_cm", D), ("product_height_cm", D),
        ("product_width_cm", D), ("product_category_name_english", S),
        ("product_volume_cm3", D)),
    "geolocation": _schema(
        ("geolocation_zip_code_prefix", L), ("geolocation_city", S),
        ("geolocation_state", S), ("geolocation_lat", D), ("geolocation_lng", D)),
}

# Order in which the cleaning job writes and reports the clean tables.
CLEAN_TABLES = ["customers", "sellers", "orders", "order_items", "payments", "reviews",
                "product_categories", "products", "geolocation"]

# Clean table -> raw table it comes from.
RAW_OF_CLEAN = {
    "customers": "customers", "sellers": "sellers", "orders": "order_headers",
    "order_items": "order_items", "payments": "payments", "reviews": "reviews",
    "product_categories": "product_categories", "products": "products",
    "geolocation": "geolocation",
}
