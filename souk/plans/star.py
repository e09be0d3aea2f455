"""Star schema over the clean tables: four dimensions and four facts.

Facts join the clean tables, not the distinct dimensions, so a key with k
clean rows multiplies the fact rows by k; unmatched rows keep NULLs and are
never dropped. Order-level aggregates are computed before joining, so the
order-grain fact joins one row per order from each side. Orders meet their
customers first, as both clean tables are dealt by customer. The aggregates come
out hash-partitioned by order_id and the joins on order_id reuse that
partitioning; AQE turns a join into a broadcast only when the runtime size of
a side is below the broadcast threshold, and splits skewed keys. The item
joins to products and sellers, whose keys are known to be hot (one seller
ships a tenth of all items), are salted as well, so they stay balanced even
without adaptive execution.

Where fact_orders is stored already, the other facts can follow it: they take its rows
for ``orders`` and None for ``customers``, so orders and customers need not be joined again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.operators.joins import salted_left_join

ORDER_TIMES = ["order_purchase_timestamp", "order_approved_at",
               "order_delivered_carrier_date", "order_delivered_customer_date",
               "order_estimated_delivery_date"]
CALENDAR = ["purchase_year", "purchase_month", "purchase_year_month"]
DELIVERY = ["delivery_time_days", "estimated_delivery_time_days", "delivery_delay_days",
            "is_delivered", "is_late_delivery", "is_on_time_delivery"]


def dim_customers(customers: DataFrame) -> DataFrame:
    """Distinct clean customer rows."""
    return customers.select("customer_id", "customer_unique_id", "customer_zip_code_prefix",
                            "customer_city", "customer_state").distinct()


def dim_products(products: DataFrame) -> DataFrame:
    """Distinct clean product rows with English category and volume."""
    return products.select(
        "product_id", "product_category_name", "product_category_name_english",
        "product_name_lenght", "product_description_lenght", "product_photos_qty",
        "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm",
        "product_volume_cm3").distinct()


def dim_sellers(sellers: DataFrame) -> DataFrame:
    """Distinct clean seller rows."""
    return sellers.select("seller_id", "seller_zip_code_prefix", "seller_city",
                          "seller_state").distinct()


def dim_date(orders: DataFrame) -> DataFrame:
    """One row per calendar date with at least one purchase (any status).

    month_name is the English name padded with blanks to nine characters.
    """
    d = F.col("date_key")
    dates = (orders.select(F.to_date("order_purchase_timestamp").alias("date_key"))
             .where(d.isNotNull()).distinct())
    return dates.select(
        "date_key", F.year(d).alias("year"), F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"), F.date_format(d, "yyyy-MM").alias("year_month"),
        F.rpad(F.date_format(d, "MMMM"), 9, " ").alias("month_name"),
        F.quarter(d).alias("quarter"))


def _orders_customers(orders: DataFrame, order_cols: list[str], customers: DataFrame | None,
                      customer_cols: list[str]) -> DataFrame:
    """Orders with columns of their customers; without ``customers``, rows of fact_orders, which have both."""
    if customers is None:
        return orders.select(*order_cols, *customer_cols)
    return orders.select(*order_cols).join(customers.select("customer_id", *customer_cols), "customer_id", "left")


def items_with_orders(items: DataFrame, orders: DataFrame, customers: DataFrame | None) -> DataFrame:
    """Each clean item with the columns of its order and customer."""
    order_side = _orders_customers(
        orders, ["order_id", "customer_id", "order_status", *ORDER_TIMES, *CALENDAR, *DELIVERY],
        customers, ["customer_unique_id", "customer_city", "customer_state"])
    return items.join(order_side, "order_id", "left")


def fact_order_items(items: DataFrame, orders: DataFrame, customers: DataFrame | None,
                     products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Item-grain fact, 31 columns: each clean item with order, customer, product, seller."""
    # Products grow with the data and no one is very hot, so they are not repeated for
    # salting; adaptive execution splits what skew there is. Sellers are few, some very hot.
    with_products = items_with_orders(items, orders, customers).join(
        products.select("product_id", "product_category_name", "product_category_name_english"),
        "product_id", "left")
    item_key = ["order_id", "order_item_id"]
    joined = salted_left_join(with_products, sellers.select("seller_id", "seller_city",
                                                             "seller_state"),
                              "seller_id", item_key)
    return joined.select(
        "order_id", "order_item_id", "product_id", "seller_id", "customer_id",
        "customer_unique_id", "order_status", *ORDER_TIMES, *CALENDAR,
        "price", "freight_value", "item_total_value", "freight_percentage",
        "product_category_name", "product_category_name_english", "seller_city",
        "seller_state", "customer_city", "customer_state", *DELIVERY)


def items_with_category(items: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Clean items with their English category, as often as the item fact has them per row of their order."""
    # A seller is listed once as a rule. Only those listed more often repeat their items.
    listed = sellers.groupBy("seller_id").count().where("count > 1")
    repeats = listed.select("seller_id", F.explode(F.sequence(F.lit(1), F.col("count"))).alias("_listed"))
    return (items.join(F.broadcast(repeats), "seller_id", "left")
            .join(products.select("product_id", "product_category_name_english"), "product_id", "left")
            .select("order_id", "product_id", "price", "freight_value", "product_category_name_english"))


def order_item_totals(items: DataFrame) -> DataFrame:
    """Per order: revenue (sum of price), freight, order value and item count."""
    return items.groupBy("order_id").agg(
        F.sum("price").alias("total_revenue"), F.sum("freight_value").alias("total_freight"),
        F.sum("item_total_value").alias("total_order_value"),
        F.count(F.lit(1)).alias("total_items"))


def order_review_summary(reviews: DataFrame) -> DataFrame:
    """Per order: mean score (NULLs ignored) and the maximum of each review flag."""
    return reviews.groupBy("order_id").agg(
        F.avg("review_score").alias("review_score"),
        F.max("is_low_review").alias("is_low_review"),
        F.max("is_high_review").alias("is_high_review"),
        F.max("has_review_comment").alias("has_review_comment"))


def fact_orders(orders: DataFrame, customers: DataFrame, items: DataFrame,
                reviews: DataFrame) -> DataFrame:
    """Order-grain fact, 28 columns.

    Item totals are 0 for an order without items; the four review columns are
    NULL for an order without reviews, and an order reviewed 1 and 4 scores
    2.5 and is both low and high.
    """
    zero = F.lit(0).cast("decimal(18,2)")
    with_customers = _orders_customers(orders, orders.columns, customers,
                                       ["customer_unique_id", "customer_city", "customer_state"])
    joined = (with_customers.join(order_item_totals(items), "order_id", "left")
              .join(order_review_summary(reviews), "order_id", "left"))
    return joined.select(
        "order_id", "customer_id", "customer_unique_id", "order_status", *ORDER_TIMES,
        *CALENDAR, *DELIVERY, "customer_city", "customer_state",
        F.coalesce(F.col("total_revenue").cast("decimal(18,2)"), zero).alias("total_revenue"),
        F.coalesce(F.col("total_freight").cast("decimal(18,2)"), zero).alias("total_freight"),
        F.coalesce(F.col("total_order_value").cast("decimal(18,2)"), zero).alias(
            "total_order_value"),
        F.coalesce("total_items", F.lit(0).cast("bigint")).alias("total_items"),
        "review_score", "is_low_review", "is_high_review", "has_review_comment")


def fact_payments(payments: DataFrame, orders: DataFrame, customers: DataFrame | None) -> DataFrame:
    """Payment-grain fact, 13 columns: payment plus the order's person, status and calendar."""
    order_side = _orders_customers(
        orders, ["order_id", "customer_id", "order_status", "order_purchase_timestamp", *CALENDAR],
        customers, ["customer_unique_id"])
    joined = payments.join(order_side, "order_id", "left")
    return joined.select(
        "order_id", "payment_sequential", "payment_type", "payment_installments",
        "payment_value", "is_installment_payment", "customer_id", "customer_unique_id",
        "order_status", "order_purchase_timestamp", *CALENDAR)


def fact_reviews(reviews: DataFrame, orders: DataFrame, customers: DataFrame | None) -> DataFrame:
    """Review-grain fact, 20 columns; empty comment text is stored as NULL."""
    order_side = _orders_customers(
        orders, ["order_id", "customer_id", "order_status", "delivery_delay_days",
                 "delivery_time_days", "is_late_delivery", "is_on_time_delivery", "purchase_year_month"],
        customers, ["customer_unique_id", "customer_city", "customer_state"])
    joined = reviews.join(order_side, "order_id", "left")
    return joined.select(
        "review_id", "order_id", "review_score",
        F.nullif("review_comment_title", F.lit("")).alias("review_comment_title"),
        F.nullif("review_comment_message", F.lit("")).alias("review_comment_message"),
        "review_creation_date", "review_answer_timestamp", "has_review_comment",
        "is_low_review", "is_high_review", "customer_id", "customer_unique_id",
        "order_status", "delivery_delay_days", "delivery_time_days", "is_late_delivery",
        "is_on_time_delivery", "purchase_year_month", "customer_city", "customer_state")
