"""Business analyses over the facts: KPIs, revenue, delivery, payments, reviews, retention.

Average order value is always item revenue / distinct orders and excludes
freight; GMV includes it. Sums are exact decimals; money, means and
percentages are rounded half away from zero to two places; a zero
denominator gives NULL. Every grouped result is a partial-then-final hash
aggregation, so a hot group key costs one row per task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.functions.measures import (mean_money, mean_of_integers, money_double,
                                     percentage, round2)
from souk.operators.totals import attach_totals

def delivered(df: DataFrame) -> DataFrame:
    """Rows whose cleaned status is exactly 'delivered'."""
    return df.where(F.col("order_status") == "delivered")


# ---------------------------------------------------------------- order KPIs

def kpi_aggregates(unique_customers: bool = False) -> list[Column]:
    """Raw aggregates behind the headline KPIs, over fact_orders rows."""
    aggs = [
        F.countDistinct("order_id").alias("_orders"),
        F.sum("total_revenue").alias("_revenue"),
        F.sum("total_freight").alias("_freight"),
        F.sum("total_order_value").alias("_gmv"),
        F.avg("review_score").alias("_score"),
        F.count(F.lit(1)).alias("_rows"),
        F.sum("is_late_delivery").alias("_late"),
        F.sum("is_on_time_delivery").alias("_on_time"),
        F.sum("is_low_review").alias("_low"),
        F.count("is_low_review").alias("_low_n"),
    ]
    if unique_customers:
        aggs.append(F.countDistinct("customer_unique_id").alias("_people"))
    return aggs


def kpi_columns(unique_customers: bool = False) -> list[Column]:
    """The nine headline KPIs (ten with unique customers) from ``kpi_aggregates``."""
    cols = [F.col("_orders").cast("bigint").alias("total_orders")]
    if unique_customers:
        cols.append(F.col("_people").cast("bigint").alias("unique_customers"))
    cols += [
        money_double(F.coalesce("_revenue", F.lit(0))).alias("total_revenue"),
        money_double(F.coalesce("_freight", F.lit(0))).alias("total_freight"),
        money_double(F.coalesce("_gmv", F.lit(0))).alias("gmv"),
        mean_money(F.coalesce("_revenue", F.lit(0)), F.col("_orders")).alias(
            "average_order_value"),
        round2("_score").alias("average_review_score"),
        percentage(F.col("_late"), F.col("_rows")).alias("late_delivery_percentage"),
        percentage(F.col("_on_time"), F.col("_rows")).alias("on_time_delivery_percentage"),
        percentage(F.col("_low"), F.col("_low_n")).alias("low_review_percentage"),
    ]
    return cols


def executive_kpis(fact_orders: DataFrame) -> DataFrame:
    """One row of headline KPIs over delivered orders.

    Late and on-time shares divide by delivered rows, so a delivered order
    with no delivery date counts in neither; the low-review share divides by
    rows that have a review.
    """
    agg = delivered(fact_orders).agg(*kpi_aggregates())
    return agg.select(*kpi_columns())


def weekly_kpis(fact_orders: DataFrame) -> DataFrame:
    """The headline KPIs per Monday-start purchase week; weeks without orders absent."""
    week = F.date_trunc("week", F.col("order_purchase_timestamp")).cast("date")
    agg = (delivered(fact_orders).withColumn("week_start", week)
           .groupBy("week_start").agg(*kpi_aggregates()))
    return agg.select("week_start", *kpi_columns()).orderBy("week_start")


# ------------------------------------------------------------- item analyses

def monthly_revenue(fact_items: DataFrame) -> DataFrame:
    """Delivered revenue per purchase month, oldest first.

    month_start_date is the month's earliest purchase date, not the 1st.
    """
    agg = delivered(fact_items).groupBy("purchase_year_month").agg(
        F.min(F.to_date("order_purchase_timestamp")).alias("month_start_date"),
        F.countDistinct("order_id").alias("_orders"),
        F.sum("price").alias("_revenue"), F.sum("freight_value").alias("_freight"),
        F.sum("item_total_value").alias("_gmv"))
    return agg.select(
        "purchase_year_month", "month_start_date",
        F.col("_orders").cast("bigint").alias("total_orders"),
        money_double("_revenue").alias("total_revenue"),
        money_double("_freight").alias("total_freight"), money_double("_gmv").alias("gmv"),
        mean_money(F.col("_revenue"), F.col("_orders")).alias("average_order_value"),
    ).orderBy("purchase_year_month")


def category_performance(fact_items: DataFrame) -> DataFrame:
    """Delivered sales per English category, revenue descending.

    Items with no product row form a NULL category.
    """
    agg = delivered(fact_items).groupBy("product_category_name_english").agg(
        F.countDistinct("order_id").alias("_orders"), F.count(F.lit(1)).alias("_items"),
        F.sum("price").alias("_revenue"), F.sum("freight_value").alias("_freight"))
    out = agg.select(
        "product_category_name_english",
        F.col("_orders").cast("bigint").alias("total_orders"),
        F.col("_items").cast("bigint").alias("total_items_sold"),
        money_double("_revenue").alias("total_revenue"),
        money_double("_freight").alias("total_freight"),
        mean_money(F.col("_revenue"), F.col("_items")).alias("average_item_price"),
        mean_money(F.col("_revenue"), F.col("_orders")).alias("average_order_value"))
    return out.orderBy(F.desc_nulls_last("total_revenue"),
                       F.asc_nulls_last("product_category_name_english"))


def top_k(df: DataFrame, metric: str, key: str, k: int | None) -> DataFrame:
    """Rows ordered by rounded ``metric`` descending (NULLs first), ties by key ascending.

    With ``k`` the result is cut to k rows, a top-k Spark runs as a
    per-task heap followed by one small merge.
    """
    ordered = df.orderBy(F.desc_nulls_first(metric), F.asc_nulls_last(key))
    return ordered.limit(k) if k is not None else ordered


def top_product_categories(fact_items: DataFrame, k: int = 15) -> DataFrame:
    """The k categories with the highest delivered revenue."""
    return top_k(category_performance(fact_items), "total_revenue",
                 "product_category_name_english", k)


def seller_performance(fact_items: DataFrame) -> DataFrame:
    """Delivered orders, items, revenue and share of all delivered revenue per seller.

    The grand total is a one-row aggregate joined back by broadcast; shares
    add up to 100 up to rounding.
    """
    rows = delivered(fact_items)
    per_seller = rows.groupBy("seller_id").agg(
        F.countDistinct("order_id").alias("_orders"), F.count(F.lit(1)).alias("_items"),
        F.sum("price").alias("_revenue"))
    total = rows.agg(F.sum("price").alias("_all"))
    joined = attach_totals(per_seller, total)
    return joined.select(
        "seller_id", F.col("_orders").cast("bigint").alias("delivered_orders"),
        F.col("_items").cast("bigint").alias("items_sold"),
        money_double("_revenue").alias("total_revenue"),
        F.when(F.col("_all") != 0, F.col("_all")).alias("_den"), "_revenue",
    ).select(
        "seller_id", "delivered_orders", "items_sold", "total_revenue",
        percentage(F.col("_revenue") * 100, F.col("_den") * 100).alias(
            "revenue_share_percentage"),
    ).orderBy(F.desc("total_revenue"), F.asc("seller_id"))


def low_review_categories(fact_items: DataFrame, fact_reviews: DataFrame,
                          min_orders: int = 100, k: int | None = 20) -> DataFrame:
    """Categories whose delivered item x review rows have the highest low-review share.

    The measures are those of delivered items left-joined to reviews on
    order_id: an order with n items and m reviews counts n x m rows, so
    total_revenue counts an item once per review and exceeds true revenue
    when orders have several reviews, and reviewed_orders counts unreviewed
    orders too. The pairs are never built: reviews are reduced to one row
    per order and items to one row per (order, category), and each sum over
    pairs is the product of the two sides' counts and sums. A hot order with
    many items and reviews therefore costs two rows, not n x m. Kept
    categories have at least ``min_orders`` distinct orders.
    """
    per_order_reviews = fact_reviews.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_m"), F.sum("review_score").alias("_score"),
        F.count("review_score").alias("_score_n"), F.sum("is_low_review").alias("_low"),
        F.count("review_id").alias("_ids"))
    per_order_items = delivered(fact_items).groupBy("order_id", "product_category_name_english").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("price").alias("_price"))
    pairs = per_order_items.join(per_order_reviews, "order_id", "left")
    n = F.col("_n")
    agg = pairs.groupBy("product_category_name_english").agg(
        F.count(F.lit(1)).alias("_orders"),
        F.sum(n * F.col("_score")).alias("_score_sum"),
        F.sum(n * F.coalesce("_score_n", F.lit(0))).alias("_score_n"),
        F.sum(n * F.col("_low")).alias("_low"),
        F.sum(n * F.coalesce("_ids", F.lit(0))).alias("_reviews"),
        F.sum(F.col("_price") * F.coalesce("_m", F.lit(1))).alias("_revenue"))
    out = agg.where(F.col("_orders") >= min_orders).select(
        "product_category_name_english",
        F.col("_orders").cast("bigint").alias("reviewed_orders"),
        mean_of_integers(F.col("_score_sum"), F.col("_score_n")).alias("average_review_score"),
        percentage(F.col("_low"), F.col("_reviews")).alias("low_review_percentage"),
        money_double("_revenue").alias("total_revenue"))
    return top_k(out, "low_review_percentage", "product_category_name_english", k)


def delivery_delay_by_product_category(fact_items: DataFrame, min_orders: int = 100,
                                       k: int | None = 20) -> DataFrame:
    """Categories with the most late delivered items per order.

    Late item rows are divided by distinct orders, so the share can exceed
    100; the day means are item-weighted.
    """
    rows = fact_items.where(F.col("is_delivered"))
    agg = rows.groupBy("product_category_name_english").agg(
        F.countDistinct("order_id").alias("_orders"),
        F.sum("delivery_time_days").alias("_time"), F.count("delivery_time_days").alias("_time_n"),
        F.sum("delivery_delay_days").alias("_delay"),
        F.count("delivery_delay_days").alias("_delay_n"),
        F.sum("is_late_delivery").alias("_late"))
    out = agg.where(F.col("_orders") >= min_orders).select(
        "product_category_name_english", F.col("_orders").cast("bigint").alias("total_orders"),
        mean_of_integers(F.col("_time"), F.col("_time_n")).alias("average_delivery_time_days"),
        mean_of_integers(F.col("_delay"), F.col("_delay_n")).alias("average_delay_days"),
        percentage(F.col("_late"), F.col("_orders")).alias("late_delivery_percentage"))
    return top_k(out, "late_delivery_percentage", "product_category_name_english", k)


# ------------------------------------------------------------ order analyses

def revenue_by_customer_state(fact_orders: DataFrame, k: int | None = None) -> DataFrame:
    """Delivered orders, people, revenue, freight, order value and score per state.

    A person buying in two states counts in both.
    """
    agg = delivered(fact_orders).groupBy("customer_state").agg(
        F.countDistinct("order_id").alias("_orders"),
        F.countDistinct("customer_unique_id").alias("_people"),
        F.sum("total_revenue").alias("_revenue"), F.sum("total_freight").alias("_freight"),
        F.avg("review_score").alias("_score"))
    out = agg.select(
        "customer_state", F.col("_orders").cast("bigint").alias("total_orders"),
        F.col("_people").cast("bigint").alias("unique_customers"),
        money_double("_revenue").alias("total_revenue"),
        money_double("_freight").alias("total_freight"),
        mean_money(F.col("_revenue"), F.col("_orders")).alias("average_order_value"),
        round2("_score").alias("average_review_score"))
    return top_k(out, "total_revenue", "customer_state", k)


def delivery_performance_by_state(fact_orders: DataFrame, k: int | None = None) -> DataFrame:
    """Delivery spans, late and on-time shares and score per state, for delivered orders.

    Shares divide flag sums over rows by distinct orders, so repeated order
    rows can push them past 100.
    """
    agg = fact_orders.where(F.col("is_delivered")).groupBy("customer_state").agg(
        F.countDistinct("order_id").alias("_orders"),
        F.sum("delivery_time_days").alias("_time"), F.count("delivery_time_days").alias("_time_n"),
        F.sum("estimated_delivery_time_days").alias("_est"),
        F.count("estimated_delivery_time_days").alias("_est_n"),
        F.sum("delivery_delay_days").alias("_delay"),
        F.count("delivery_delay_days").alias("_delay_n"),
        F.sum("is_late_delivery").alias("_late"), F.sum("is_on_time_delivery").alias("_on"),
        F.avg("review_score").alias("_score"))
    out = agg.select(
        "customer_state", F.col("_orders").cast("bigint").alias("delivered_orders"),
        mean_of_integers(F.col("_time"), F.col("_time_n")).alias("average_delivery_time_days"),
        mean_of_integers(F.col("_est"), F.col("_est_n")).alias(
            "average_estimated_delivery_time_days"),
        mean_of_integers(F.col("_delay"), F.col("_delay_n")).alias("average_delay_days"),
        percentage(F.col("_late"), F.col("_orders")).alias("late_delivery_percentage"),
        percentage(F.col("_on"), F.col("_orders")).alias("on_time_delivery_percentage"),
        round2("_score").alias("average_review_score"))
    return top_k(out, "late_delivery_percentage", "customer_state", k)


def customer_frequency_distribution(fact_orders: DataFrame) -> DataFrame:
    """How many people placed k distinct delivered orders, for every k present.

    A NULL person counts as one person.
    """
    per_person = delivered(fact_orders).groupBy("customer_unique_id").agg(
        F.countDistinct("order_id").alias("total_orders"))
    return (per_person.groupBy("total_orders").agg(F.count(F.lit(1)).alias("customer_count"))
            .select(F.col("total_orders").cast("bigint"), "customer_count")
            .orderBy("total_orders"))


def repeat_customer_rate(fact_orders: DataFrame) -> DataFrame:
    """People with a delivered order, those with more than one, and their share."""
    per_person = delivered(fact_orders).groupBy("customer_unique_id").agg(
        F.countDistinct("order_id").alias("_orders"))
    agg = per_person.agg(F.count(F.lit(1)).alias("total_customers"),
                         F.count(F.when(F.col("_orders") > 1, 1)).alias("repeat_customers"))
    return agg.select(
        "total_customers", "repeat_customers",
        percentage(F.col("repeat_customers"), F.col("total_customers")).alias(
            "repeat_customer_percentage"))


def order_status_distribution(orders: DataFrame) -> DataFrame:
    """Rows and share of rows per cleaned status (NULL status its own group), count descending.

    The few status groups are joined to the one-row total by broadcast.
    """
    counts = orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("total_orders"))
    total = orders.agg(F.count(F.lit(1)).alias("_all"))
    return (attach_totals(counts, total)
            .select("order_status", "total_orders",
                    percentage(F.col("total_orders"), F.col("_all")).alias("percentage"))
            .orderBy(F.desc("total_orders"), F.asc_nulls_last("order_status")))


# ------------------------------------------------------- payments and reviews

def payment_type_analysis(fact_payments: DataFrame) -> DataFrame:
    """Orders, records, value and instalments per payment type, any status, value descending."""
    agg = fact_payments.groupBy("payment_type").agg(
        F.countDistinct("order_id").alias("_orders"), F.count(F.lit(1)).alias("_rows"),
        F.sum("payment_value").alias("_value"),
        F.sum("payment_installments").alias("_inst"),
        F.count("payment_installments").alias("_inst_n"))
    out = agg.select(
        "payment_type", F.col("_orders").cast("bigint").alias("total_orders"),
        F.col("_rows").cast("bigint").alias("total_payment_records"),
        money_double("_value").alias("total_payment_value"),
        mean_money(F.col("_value"), F.col("_rows")).alias("average_payment_value"),
        mean_of_integers(F.col("_inst"), F.col("_inst_n")).alias("average_installments"))
    return out.orderBy(F.desc_nulls_last("total_payment_value"), F.asc_nulls_last("payment_type"))


DELAY_BUCKETS = ["On time / Early", "1-3 days late", "4-7 days late", "8-15 days late",
                 "More than 15 days late", "Unknown"]


def delay_bucket(delay: Column) -> Column:
    """Delivery delay in days to its reporting bucket; NULL is 'Unknown'."""
    return (F.when(delay.isNull(), "Unknown").when(delay <= 0, "On time / Early")
            .when(delay <= 3, "1-3 days late").when(delay <= 7, "4-7 days late")
            .when(delay <= 15, "8-15 days late").otherwise("More than 15 days late"))


def review_delay_aggregates() -> list[Column]:
    """Raw aggregates behind ``review_delay_impact``."""
    return [F.count(F.lit(1)).alias("_rows"), F.sum("review_score").alias("_score"),
            F.count("review_score").alias("_score_n"), F.sum("is_low_review").alias("_low"),
            F.sum("is_high_review").alias("_high")]


def review_delay_columns() -> list[Column]:
    return [F.col("_rows").cast("bigint").alias("total_reviews"),
            mean_of_integers(F.col("_score"), F.col("_score_n")).alias("average_review_score"),
            percentage(F.col("_low"), F.col("_rows")).alias("low_review_percentage"),
            percentage(F.col("_high"), F.col("_rows")).alias("high_review_percentage")]


def review_delay_impact(fact_reviews: DataFrame) -> DataFrame:
    """Review volume, mean score and low / high shares per delay bucket, any status."""
    agg = (fact_reviews.withColumn("delay_bucket", delay_bucket(F.col("delivery_delay_days")))
           .groupBy("delay_bucket").agg(*review_delay_aggregates()))
    return agg.select("delay_bucket", *review_delay_columns()).orderBy(
        F.desc_nulls_last("average_review_score"), F.asc("delay_bucket"))
