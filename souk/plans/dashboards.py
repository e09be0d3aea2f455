"""Dashboard measures: KPI slices, run rate and seller leaderboard.

The ten dashboard measures are the nine headline KPIs plus unique customers,
computed within any slice of delivered orders. They are defined once, in
``souk.plans.analyses``, and reused here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.functions.measures import mean_money, mean_of_integers, money_double, percentage
from souk.functions.text import latin_words
from souk.operators.joins import salted_left_join
from souk.operators.totals import attach_totals
from souk.plans.analyses import delivered, kpi_aggregates, kpi_columns


def kpi_measures(fact_orders: DataFrame, by: list[str]) -> DataFrame:
    """The ten dashboard measures of delivered orders per group of ``by`` columns.

    Distinct counts are computed within each slice, so slices are not additive.
    """
    agg = delivered(fact_orders).groupBy(*by).agg(*kpi_aggregates(unique_customers=True))
    return agg.select(*by, *kpi_columns(unique_customers=True)).orderBy(
        *[F.asc_nulls_last(c) for c in by])


def kpi_measures_by_category(fact_orders: DataFrame, items: DataFrame,
                             products: DataFrame) -> DataFrame:
    """The ten measures and freight of delivered orders, sliced by English product category.

    An order counts once in each category that it contains: with the revenue and
    freight of those items, and with its whole delivery and review. Items without a
    known product, and orders without items, fall in the NULL category.
    """
    category = "product_category_name_english"
    parts = items.join(products.select("product_id", category), "product_id", "left").groupBy(
        "order_id", category).agg(
        F.sum("price").alias("total_revenue"), F.sum("freight_value").alias("total_freight"),
        F.sum("item_total_value").alias("total_order_value"))
    orders = delivered(fact_orders).drop("total_revenue", "total_freight", "total_order_value")
    sliced = orders.join(parts, "order_id", "left")
    people = (sliced.where(F.col("customer_unique_id").isNotNull())
              .groupBy(category, "customer_unique_id").agg(F.countDistinct("order_id").alias("_n"))
              .groupBy(F.col(category).alias("_slice")).agg(
                  F.count(F.lit(1)).alias("_people"), F.sum((F.col("_n") > 1).cast("long")).alias("_again")))
    measures = kpi_measures(sliced, [category])
    repeat = percentage(F.col("_again"), F.col("_people")).alias("repeat_customer_percentage")
    order = [category, "total_orders", "unique_customers", "repeat_customer_percentage",
             "total_revenue", "total_freight", "gmv", "average_order_value", "average_review_score",
             "late_delivery_percentage", "on_time_delivery_percentage", "low_review_percentage"]
    return measures.drop("repeat_customer_percentage").join(
        people, measures[category].eqNullSafe(people["_slice"]), "left").select(
        "*", repeat).select(*order).orderBy(F.asc_nulls_last(category))


def order_seller_states(items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Distinct (order_id, seller_state) pairs of the sellers that shipped each order.

    The join to sellers is salted (one seller ships a large share of items);
    items whose seller is unknown are left out.
    """
    known = sellers.select("seller_id", "seller_state", F.lit(True).alias("_known"))
    joined = salted_left_join(items.select("order_id", "order_item_id", "seller_id"), known,
                              "seller_id", ["order_id", "order_item_id"])
    return joined.where(F.col("_known")).select("order_id", "seller_state").distinct()


def kpi_measures_by_seller_state(fact_orders: DataFrame, items: DataFrame,
                                 sellers: DataFrame) -> DataFrame:
    """The ten measures sliced by the state of the sellers who shipped each order.

    An order with sellers in two states counts in both, with its whole
    revenue, freight and review; an order without items or sellers falls in
    the NULL state.
    """
    sliced = delivered(fact_orders).join(order_seller_states(items, sellers), "order_id",
                                         "left")
    return kpi_measures(sliced, ["seller_state"])


def revenue_run_rate(fact_items: DataFrame, months: int = 3) -> DataFrame:
    """Annualised trailing mean of delivered monthly revenue, for every calendar month.

    Months run from the first to the last month with delivered revenue; empty
    months count as 0 and the window never reaches before the first month.
    The window runs over calendar months, a few hundred rows at most.
    """
    monthly = delivered(fact_items).groupBy("purchase_year_month").agg(
        F.sum("price").alias("_revenue"))
    first_of = F.to_date(F.concat(F.col("purchase_year_month"), F.lit("-01")))
    bounds = monthly.agg(F.min(first_of).alias("_lo"), F.max(first_of).alias("_hi"))
    calendar = bounds.select(F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH")))
                             .alias("_month")).select(
        F.date_format("_month", "yyyy-MM").alias("purchase_year_month"))
    filled = calendar.join(F.broadcast(monthly), "purchase_year_month", "left").withColumn(
        "_revenue", F.coalesce("_revenue", F.lit(0).cast("decimal(28,2)")))
    w = Window.orderBy("purchase_year_month").rowsBetween(-(months - 1), 0)
    windowed = (filled.withColumn("_sum", F.sum("_revenue").over(w))
                .withColumn("_n", F.count(F.lit(1)).over(w)))
    return windowed.select(
        "purchase_year_month", money_double("_revenue").alias("total_revenue"),
        mean_money(F.col("_sum"), F.col("_n")).alias("trailing_3_month_revenue"),
        mean_money(F.col("_sum") * 12, F.col("_n")).alias("annualised_run_rate"),
    ).orderBy("purchase_year_month")


def seller_delivery_performance(fact_items: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Per seller: delivered orders, late orders and their share, and the orders' mean review.

    An order counts once per seller however many of its items that seller
    shipped; its review score is the order-level mean from the order fact.
    Sellers rank by late share (NULLs first), then by id.
    """
    scores = fact_orders.groupBy("order_id").agg(F.avg("review_score").alias("_score"))
    per_pair = (delivered(fact_items).groupBy("seller_id", "order_id")
                .agg(F.max("is_late_delivery").alias("_late")))
    joined = per_pair.join(scores, "order_id", "left")
    agg = joined.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("delivered_orders"), F.sum("_late").alias("late_orders"),
        F.avg("_score").alias("_score"))
    return agg.select(
        "seller_id", "delivered_orders", F.col("late_orders").cast("bigint"),
        percentage(F.col("late_orders"), F.col("delivered_orders")).alias(
            "late_order_percentage"),
        F.round("_score", 2).alias("average_review_score"),
    ).orderBy(F.desc_nulls_first("late_order_percentage"), "seller_id")


def geolocation_coverage(customers: DataFrame, sellers: DataFrame,
                         geolocation: DataFrame) -> DataFrame:
    """Per state and party (customer or seller): rows, and rows whose zip prefix has a coordinate.

    The coordinate table is reduced to its distinct zip prefixes and
    semi-joined, so repeated points per zip never multiply rows.
    """
    zips = geolocation.select(F.col("geolocation_zip_code_prefix").alias("_zip")).distinct()
    parties = customers.select(F.lit("customer").alias("party"),
                               F.col("customer_state").alias("state"),
                               F.col("customer_zip_code_prefix").alias("_z")).unionByName(
        sellers.select(F.lit("seller").alias("party"), F.col("seller_state").alias("state"),
                       F.col("seller_zip_code_prefix").alias("_z")))
    located = parties.join(zips, parties["_z"] == zips["_zip"], "left_semi")
    total = parties.groupBy("party", "state").agg(F.count(F.lit(1)).alias("total_rows"))
    hits = located.groupBy(F.col("party").alias("_p"), F.col("state").alias("_s")).agg(
        F.count(F.lit(1)).alias("_located"))
    joined = total.join(hits, (total["party"] == hits["_p"]) & total["state"].eqNullSafe(
        hits["_s"]), "left")
    located_rows = F.coalesce("_located", F.lit(0)).cast("bigint")
    return joined.select(
        "party", "state", "total_rows", located_rows.alias("located_rows"),
        percentage(located_rows, F.col("total_rows")).alias("located_percentage"),
    ).orderBy("party", F.asc_nulls_last("state"))


EARTH_RADIUS_KM = 6371.0
# Distance bands in km, lower bounds inclusive, as (label, lower, upper).
DISTANCE_BANDS = [("0-50 km", 0, 50), ("50-200 km", 50, 200), ("200-500 km", 200, 500),
                  ("500-1000 km", 500, 1000), ("1000+ km", 1000, None)]


def haversine_km(lat1, lng1, lat2, lng2):
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat, dlng = p2 - p1, F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def distance_band(km):
    band = F.lit("Unknown")
    for label, lower, upper in reversed(DISTANCE_BANDS):
        cond = (km >= lower) if upper is None else ((km >= lower) & (km < upper))
        band = F.when(cond, label).otherwise(band)
    return F.when(km.isNull(), "Unknown").otherwise(band)


def zip_points(geolocation: DataFrame) -> DataFrame:
    """One point per zip prefix: the mean of its cleaned (zip, city, state) centres."""
    return geolocation.groupBy(F.col("geolocation_zip_code_prefix").alias("_zip")).agg(
        F.avg("geolocation_lat").alias("_lat"), F.avg("geolocation_lng").alias("_lng"))


def delivery_distance_bands(fact_orders: DataFrame, orders: DataFrame, customers: DataFrame,
                            items: DataFrame, sellers: DataFrame,
                            geolocation: DataFrame) -> DataFrame:
    """Delivered orders by the distance from the customer to the farthest shipping seller.

    The customer side of each order is reduced to one point (the mean of its
    customers' zip points) before it meets the order's distinct seller zips,
    so no customer x seller pairs are built. The order's distance is the
    largest customer-to-seller distance; it is 'Unknown' when the customer
    point or any seller point is missing, or the order has no known seller.
    Per band, over delivered order-fact rows: distinct orders, mean delivery
    days, late share of rows and mean review score, rounded to two places.
    """
    points = zip_points(geolocation)
    cust = (orders.select("order_id", "customer_id").distinct()
            .join(customers.select("customer_id",
                                   F.col("customer_zip_code_prefix").alias("_zip")),
                  "customer_id")
            .join(points, "_zip")
            .groupBy("order_id").agg(F.avg("_lat").alias("_clat"), F.avg("_lng").alias("_clng")))
    known = sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("_zip"),
                           F.lit(True).alias("_known"))
    seller_zips = (salted_left_join(items.select("order_id", "order_item_id", "seller_id"),
                                    known, "seller_id", ["order_id", "order_item_id"])
                   .where(F.col("_known")).select("order_id", "_zip").distinct()
                   .join(points, "_zip", "left"))
    km = haversine_km(F.col("_clat"), F.col("_clng"), F.col("_lat"), F.col("_lng"))
    per_order = (seller_zips.join(cust, "order_id", "left").select("order_id", km.alias("_km"))
                 .groupBy("order_id").agg(F.max("_km").alias("_far"),
                                          F.max(F.col("_km").isNull().cast("int")).alias("_gap")))
    distance = F.when(F.col("_gap") == 0, F.col("_far"))
    rows = delivered(fact_orders).join(per_order, "order_id", "left").withColumn(
        "distance_band", distance_band(distance))
    agg = rows.groupBy("distance_band").agg(
        F.countDistinct("order_id").alias("_orders"),
        F.sum("delivery_time_days").alias("_days"), F.count("delivery_time_days").alias("_days_n"),
        F.sum("is_late_delivery").alias("_late"), F.count(F.lit(1)).alias("_rows"),
        F.avg("review_score").alias("_score"))
    order = F.lit(len(DISTANCE_BANDS))
    for i, (label, _, _) in reversed(list(enumerate(DISTANCE_BANDS))):
        order = F.when(F.col("distance_band") == label, i).otherwise(order)
    return agg.select(
        "distance_band", F.col("_orders").cast("bigint").alias("total_orders"),
        mean_of_integers(F.col("_days"), F.col("_days_n")).alias("average_delivery_time_days"),
        percentage(F.col("_late"), F.col("_rows")).alias("late_delivery_percentage"),
        F.round("_score", 2).alias("average_review_score"), order.alias("_order"),
    ).orderBy("_order").drop("_order")


def cohort_retention(fact_orders: DataFrame) -> DataFrame:
    """People by month of first delivered purchase, and how many buy in each later month.

    A person's cohort is the month of their first delivered purchase; month
    offset 0 is the cohort itself (all of it). Per (cohort, offset present):
    cohort size, people with a delivered purchase in that month, and their
    share of the cohort. A NULL person is one person. Built from one row per
    (person, month) and one per person, so no pairs are formed.
    """
    month = F.to_date(F.date_trunc("month", F.col("order_purchase_timestamp")))
    active = (delivered(fact_orders).where(F.col("order_purchase_timestamp").isNotNull())
              .select("customer_unique_id", month.alias("_month")).distinct())
    first = active.groupBy("customer_unique_id").agg(F.min("_month").alias("_cohort"))
    sizes = first.groupBy("_cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    joined = active.join(first, active["customer_unique_id"].eqNullSafe(
        first["customer_unique_id"])).select("_month", "_cohort")
    offset = F.months_between("_month", "_cohort").cast("int")
    counts = joined.groupBy("_cohort", offset.alias("months_since_first")).agg(
        F.count(F.lit(1)).alias("active_customers"))
    return counts.join(sizes, "_cohort").select(
        F.date_format("_cohort", "yyyy-MM").alias("cohort_month"), "months_since_first",
        F.col("cohort_size").cast("bigint"), F.col("active_customers").cast("bigint"),
        percentage(F.col("active_customers"), F.col("cohort_size")).alias(
            "retention_percentage"),
    ).orderBy("cohort_month", "months_since_first")


def seller_cohort_growth(fact_items: DataFrame) -> DataFrame:
    """Sellers by month of first delivered sale, with activity and revenue in later months.

    Per (cohort month, months since first sale present): sellers in the
    cohort, sellers with a delivered item that month, their share, and the
    cohort's delivered item revenue that month. Built from one row per
    (seller, month), so a seller with a large share of items costs one row
    per month after map-side combining.
    """
    month = F.to_date(F.date_trunc("month", F.col("order_purchase_timestamp")))
    per_month = (delivered(fact_items).where(F.col("order_purchase_timestamp").isNotNull())
                 .groupBy("seller_id", month.alias("_month"))
                 .agg(F.sum("price").alias("_revenue")))
    first = per_month.groupBy("seller_id").agg(F.min("_month").alias("_cohort"))
    sizes = first.groupBy("_cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    joined = per_month.join(first, per_month["seller_id"].eqNullSafe(first["seller_id"]))
    offset = F.months_between("_month", "_cohort").cast("int")
    agg = joined.groupBy("_cohort", offset.alias("months_since_first")).agg(
        F.count(F.lit(1)).alias("active_sellers"), F.sum("_revenue").alias("_revenue"))
    return agg.join(sizes, "_cohort").select(
        F.date_format("_cohort", "yyyy-MM").alias("cohort_month"), "months_since_first",
        F.col("cohort_size").cast("bigint"), F.col("active_sellers").cast("bigint"),
        percentage(F.col("active_sellers"), F.col("cohort_size")).alias("active_percentage"),
        money_double("_revenue").alias("cohort_revenue"),
    ).orderBy("cohort_month", "months_since_first")


def category_seasonality(fact_items: DataFrame) -> DataFrame:
    """Delivered revenue per English category and calendar month of the year.

    Per (category, month 1-12 present): distinct orders, item revenue, and
    that month's share of the category's delivered revenue over all months.
    The category totals are a grouped aggregate joined back on the category
    (one row per category), so no window spans a category's rows.
    """
    rows = delivered(fact_items).where(F.col("purchase_month").isNotNull())
    cat = "product_category_name_english"
    per_month = rows.groupBy(cat, "purchase_month").agg(
        F.countDistinct("order_id").alias("_orders"), F.sum("price").alias("_revenue"))
    totals = rows.groupBy(F.col(cat).alias("_cat")).agg(F.sum("price").alias("_total"))
    joined = per_month.join(totals, per_month[cat].eqNullSafe(totals["_cat"]))
    return joined.select(
        cat, F.col("purchase_month").alias("month_of_year"),
        F.col("_orders").cast("bigint").alias("total_orders"),
        money_double("_revenue").alias("total_revenue"),
        percentage(F.col("_revenue") * 100, F.when(F.col("_total") != 0, F.col("_total") * 100))
        .alias("revenue_share_percentage"),
    ).orderBy(F.asc_nulls_last(cat), "month_of_year")


def installment_plan_distribution(fact_payments: DataFrame) -> DataFrame:
    """Payment records per number of instalments, any order status.

    Per instalment count (NULL kept as its own group): payment records,
    distinct orders, total and mean payment value, and the group's share of
    all payment records. The grand total is a one-row aggregate attached by
    broadcast, so the payments are scanned and shuffled once, partially
    aggregated per task.
    """
    agg = fact_payments.groupBy("payment_installments").agg(
        F.count(F.lit(1)).alias("_rows"), F.countDistinct("order_id").alias("_orders"),
        F.sum("payment_value").alias("_value"))
    total = fact_payments.agg(F.count(F.lit(1)).alias("_all_rows"))
    return attach_totals(agg, total).select(
        "payment_installments",
        F.col("_rows").cast("bigint").alias("total_payment_records"),
        F.col("_orders").cast("bigint").alias("total_orders"),
        money_double("_value").alias("total_payment_value"),
        mean_money(F.col("_value"), F.col("_rows")).alias("average_payment_value"),
        percentage(F.col("_rows"), F.col("_all_rows")).alias("record_share_percentage"),
    ).orderBy(F.asc_nulls_last("payment_installments"))


def freight_cost_by_route(fact_items: DataFrame) -> DataFrame:
    """Freight paid on delivered items per customer state and shipping route.

    Per (customer state, whether the seller is in the same state; NULL when
    either state is unknown): items, distinct orders, total freight, total
    item price, freight as a share of price and mean freight per item. One
    grouped pass over the item fact, partially aggregated before its shuffle,
    so a state holding most items costs one row per task.
    """
    rows = delivered(fact_items).withColumn(
        "same_state_shipping", F.col("seller_state") == F.col("customer_state"))
    agg = rows.groupBy("customer_state", "same_state_shipping").agg(
        F.count(F.lit(1)).alias("_items"), F.countDistinct("order_id").alias("_orders"),
        F.sum("freight_value").alias("_freight"), F.sum("price").alias("_price"),
        F.count("freight_value").alias("_freight_n"))
    return agg.select(
        "customer_state", "same_state_shipping",
        F.col("_items").cast("bigint").alias("total_items"),
        F.col("_orders").cast("bigint").alias("total_orders"),
        money_double("_freight").alias("total_freight"),
        money_double("_price").alias("total_price"),
        percentage(F.col("_freight") * 100, F.when(F.col("_price") != 0, F.col("_price") * 100))
        .alias("freight_share_percentage"),
        mean_money(F.col("_freight"), F.col("_freight_n")).alias("average_freight_per_item"),
    ).orderBy(F.asc_nulls_last("customer_state"), F.asc_nulls_last("same_state_shipping"))


def review_response_time(fact_reviews: DataFrame) -> DataFrame:
    """How fast reviews are answered, per review score (NULL kept as a group).

    Per score: review rows, rows with a comment, rows with both the creation
    date and the answer timestamp, the mean hours from creation to answer
    over those rows, and the share of them answered within one day. Spans are
    whole seconds, so the mean is exact before rounding.
    """
    span = (F.unix_timestamp("review_answer_timestamp")
            - F.unix_timestamp("review_creation_date"))
    agg = fact_reviews.withColumn("_span", span).groupBy("review_score").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("has_review_comment").alias("_commented"),
        F.count("_span").alias("_timed"), F.sum("_span").alias("_seconds"),
        F.count(F.when(F.col("_span") <= 86400, 1)).alias("_within_day"))
    return agg.select(
        "review_score", F.col("_rows").cast("bigint").alias("total_reviews"),
        F.coalesce(F.col("_commented"), F.lit(0)).cast("bigint").alias("reviews_with_comment"),
        F.col("_timed").cast("bigint").alias("answered_reviews"),
        mean_of_integers(F.col("_seconds"), F.col("_timed") * 3600).alias("average_response_hours"),
        percentage(F.col("_within_day"), F.col("_timed")).alias("answered_within_day_percentage"),
    ).orderBy(F.asc_nulls_last("review_score"))


def basket_size_distribution(fact_orders: DataFrame) -> DataFrame:
    """The nine headline KPIs of delivered orders per number of items in the order.

    Adds each basket size's share of all delivered orders. The sizes are few,
    so the grouped aggregate is small; the grand total is a one-row aggregate
    attached by broadcast.
    """
    rows = delivered(fact_orders)
    agg = rows.groupBy("total_items").agg(*kpi_aggregates())
    total = rows.agg(F.countDistinct("order_id").alias("_all_orders"))
    return attach_totals(agg, total).select(
        "total_items", *kpi_columns(),
        percentage(F.col("_orders"), F.col("_all_orders")).alias("order_share_percentage"),
    ).orderBy(F.asc_nulls_last("total_items"))


def order_approval_lag(fact_orders: DataFrame) -> DataFrame:
    """How long payment approval takes, per order status (NULL kept as a group).

    Per status: orders, orders with both a purchase and an approval time, the
    mean hours from purchase to approval over those, and the share approved
    within one hour. Spans are whole seconds, so the mean is exact before
    rounding; one grouped pass, partially aggregated before its shuffle.
    """
    span = (F.unix_timestamp("order_approved_at")
            - F.unix_timestamp("order_purchase_timestamp"))
    agg = fact_orders.withColumn("_span", span).groupBy("order_status").agg(
        F.count(F.lit(1)).alias("_rows"), F.count("_span").alias("_timed"),
        F.sum("_span").alias("_seconds"),
        F.count(F.when(F.col("_span") <= 3600, 1)).alias("_within_hour"))
    return agg.select(
        "order_status", F.col("_rows").cast("bigint").alias("total_orders"),
        F.col("_timed").cast("bigint").alias("approved_orders"),
        mean_of_integers(F.col("_seconds"), F.col("_timed") * 3600).alias("average_approval_hours"),
        percentage(F.col("_within_hour"), F.col("_timed")).alias("approved_within_hour_percentage"),
    ).orderBy(F.desc("total_orders"), F.asc_nulls_last("order_status"))


# ------------------------------------------------------- money, routes, complaints

def payment_reconciliation(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose payments do not add up exactly to their items plus freight.

    Both sides are summed per order before they meet, and an order that only one side knows
    counts as 0 on the other. The differences add up to all payments minus all items.
    """
    ordered = items.groupBy("order_id").agg(F.sum("item_total_value").alias("_ordered"),
                                            F.count(F.lit(1)).alias("_items"))
    paid = payments.groupBy("order_id").agg(F.sum("payment_value").alias("_paid"), F.count(F.lit(1)).alias("_payments"))
    both = ordered.join(paid, "order_id", "full").select(
        "order_id", *[F.coalesce(c, F.lit(0).cast("decimal(18,2)")).cast("decimal(18,2)").alias(n) for c, n in
                      [("_ordered", "order_value"), ("_paid", "paid_value")]],
        F.coalesce("_items", F.lit(0).cast("long")).alias("item_rows"),
        F.coalesce("_payments", F.lit(0).cast("long")).alias("payment_rows"))
    return both.where(F.col("paid_value") != F.col("order_value")).select(
        "order_id", "order_value", "paid_value",
        (F.col("paid_value") - F.col("order_value")).cast("decimal(18,2)").alias("difference"),
        "item_rows", "payment_rows")


def transit_route_performance(orders: DataFrame, customers: DataFrame, items: DataFrame,
                              sellers: DataFrame) -> DataFrame:
    """Days to dispatch, days in transit and late share of delivered orders per route between states.

    An order counts once per state that it ships from; unknown sellers and orders without
    items fall under NULL. Spans are exact, not floored; those with a missing time are left out.
    """
    states = salted_left_join(
        items.select("order_id", "order_item_id", "seller_id"), sellers.select("seller_id", "seller_state"),
        "seller_id", ["order_id", "order_item_id"]).select("order_id", "seller_state").distinct()
    pairs = delivered(orders).join(states, "order_id", "left").join(
        customers.select("customer_id", "customer_state"), "customer_id", "left")
    dispatch = F.timestamp_diff("SECOND", F.col("order_purchase_timestamp"), F.col("order_delivered_carrier_date"))
    transit = F.timestamp_diff("SECOND", F.col("order_delivered_carrier_date"), F.col("order_delivered_customer_date"))
    agg = pairs.groupBy("seller_state", "customer_state").agg(
        F.countDistinct("order_id").alias("delivered_orders"), F.count(F.lit(1)).alias("_n"),
        F.sum(dispatch).alias("_dispatch"), (F.count(dispatch) * 86400).alias("_dispatch_n"),
        F.sum(transit).alias("_transit"), (F.count(transit) * 86400).alias("_transit_n"),
        F.sum("is_late_delivery").alias("_late"))
    return agg.select(
        "seller_state", "customer_state", "delivered_orders",
        mean_of_integers(F.col("_dispatch"), F.col("_dispatch_n")).alias("average_dispatch_days"),
        mean_of_integers(F.col("_transit"), F.col("_transit_n")).alias("average_transit_days"),
        percentage(F.col("_late"), F.col("_n")).alias("late_delivery_percentage"))


def low_review_terms(reviews: DataFrame) -> DataFrame:
    """Words of review comments: how many reviews hold each, and how many of those are low.

    ``lift`` compares a word's share of low reviews with that of all commented reviews; above 1,
    the word is typical of complaints. Each task counts its own reviews first, so a word that all
    of them hold costs one row per task.
    """
    said = reviews.where(F.col("review_score").isNotNull() & (F.col("has_review_comment") == 1)).select(
        "is_low_review", "review_comment_message")
    total = said.agg(F.count(F.lit(1)).alias("_all"), F.sum("is_low_review").alias("_low"))
    terms = said.select("is_low_review", F.explode(latin_words("review_comment_message")).alias("term")).groupBy(
        "term").agg(F.count(F.lit(1)).alias("review_count"), F.sum("is_low_review").alias("low_review_count"))
    share = F.col("low_review_count") / F.col("review_count")
    return attach_totals(terms, total).select(
        "term", "review_count", "low_review_count",
        percentage(F.col("low_review_count"), F.col("review_count")).alias("low_review_percentage"),
        F.when(F.col("_low") > 0, share / (F.col("_low") / F.col("_all"))).alias("lift"))
