"""The reporting views of the warehouse as SQL over its clean tables.

A view holds no rows: whoever reads it sees the tables as they are at that moment. Each
statement gives the same result as the function of the same name in ``souk.plans``.
``{ns}`` stands for the namespace that holds the tables.
"""

from __future__ import annotations


def _hundredths(numerator: str, denominator: str) -> str:
    """numerator / denominator / 100 for whole numbers, rounded half away from zero; NULL over 0."""
    return (f"CASE WHEN {denominator} > 0 THEN CAST(CASE WHEN {numerator} < 0 THEN -1 ELSE 1 END * "
            f"((2 * abs({numerator}) + {denominator}) DIV (2 * {denominator})) AS DOUBLE) / 100 END")


def _mean_money(total: str, count: str) -> str:
    return _hundredths(f"CAST({total} * 100 AS DECIMAL(38,0))", count)


def _mean(column: str) -> str:
    """Mean of a whole-number column."""
    return _hundredths(f"(sum({column}) * 100)", f"count({column})")


def _percentage(part: str, whole: str) -> str:
    return _hundredths(f"({part} * 10000)", whole)


def _money(total: str) -> str:
    return f"CAST(round({total}, 2) AS DOUBLE)"


_ORDERS = "count(DISTINCT order_id)"
_ORDER_TIMES = """o.order_purchase_timestamp, o.order_approved_at, o.order_delivered_carrier_date,
  o.order_delivered_customer_date, o.order_estimated_delivery_date"""
_DELIVERY = """o.delivery_time_days, o.estimated_delivery_time_days, o.delivery_delay_days,
  o.is_delivered, o.is_late_delivery, o.is_on_time_delivery"""

#: Statements by view, each after those it reads.
VIEW_SQL: dict[str, str] = {
    "dim_customers": """
SELECT DISTINCT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
FROM {ns}.customers""",
    "dim_products": """
SELECT DISTINCT product_id, product_category_name, product_category_name_english, product_name_lenght,
  product_description_lenght, product_photos_qty, product_weight_g, product_length_cm, product_height_cm,
  product_width_cm, product_volume_cm3
FROM {ns}.products""",
    "dim_sellers": """
SELECT DISTINCT seller_id, seller_zip_code_prefix, seller_city, seller_state FROM {ns}.sellers""",
    "dim_date": """
SELECT date_key, year(date_key) AS year, month(date_key) AS month, day(date_key) AS day,
  date_format(date_key, 'yyyy-MM') AS year_month, rpad(date_format(date_key, 'MMMM'), 9, ' ') AS month_name,
  quarter(date_key) AS quarter
FROM (SELECT DISTINCT CAST(order_purchase_timestamp AS DATE) AS date_key FROM {ns}.orders
      WHERE order_purchase_timestamp IS NOT NULL)""",
    "fact_order_items": f"""
SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, o.customer_id, c.customer_unique_id, o.order_status,
  {_ORDER_TIMES}, o.purchase_year, o.purchase_month, o.purchase_year_month, i.price, i.freight_value,
  i.item_total_value, i.freight_percentage, p.product_category_name, p.product_category_name_english,
  s.seller_city, s.seller_state, c.customer_city, c.customer_state, {_DELIVERY}
FROM {{ns}}.order_items i
LEFT JOIN {{ns}}.orders o ON i.order_id = o.order_id
LEFT JOIN {{ns}}.customers c ON o.customer_id = c.customer_id
LEFT JOIN {{ns}}.products p ON i.product_id = p.product_id
LEFT JOIN {{ns}}.sellers s ON i.seller_id = s.seller_id""",
    "fact_orders": f"""
SELECT o.order_id, o.customer_id, c.customer_unique_id, o.order_status, {_ORDER_TIMES}, o.purchase_year,
  o.purchase_month, o.purchase_year_month, {_DELIVERY}, c.customer_city, c.customer_state,
  CAST(coalesce(i.revenue, 0) AS DECIMAL(18,2)) AS total_revenue,
  CAST(coalesce(i.freight, 0) AS DECIMAL(18,2)) AS total_freight,
  CAST(coalesce(i.value, 0) AS DECIMAL(18,2)) AS total_order_value, coalesce(i.items, 0) AS total_items,
  r.review_score, r.is_low_review, r.is_high_review, r.has_review_comment
FROM {{ns}}.orders o
LEFT JOIN (SELECT order_id, sum(price) AS revenue, sum(freight_value) AS freight, sum(item_total_value) AS value,
             count(*) AS items FROM {{ns}}.order_items GROUP BY order_id) i ON o.order_id = i.order_id
LEFT JOIN (SELECT order_id, avg(review_score) AS review_score, max(is_low_review) AS is_low_review,
             max(is_high_review) AS is_high_review, max(has_review_comment) AS has_review_comment
           FROM {{ns}}.reviews GROUP BY order_id) r ON o.order_id = r.order_id
LEFT JOIN {{ns}}.customers c ON o.customer_id = c.customer_id""",
    "fact_payments": """
SELECT p.order_id, p.payment_sequential, p.payment_type, p.payment_installments, p.payment_value,
  p.is_installment_payment, o.customer_id, c.customer_unique_id, o.order_status, o.order_purchase_timestamp,
  o.purchase_year, o.purchase_month, o.purchase_year_month
FROM {ns}.payments p
LEFT JOIN {ns}.orders o ON p.order_id = o.order_id
LEFT JOIN {ns}.customers c ON o.customer_id = c.customer_id""",
    "fact_reviews": """
SELECT r.review_id, r.order_id, r.review_score, nullif(r.review_comment_title, '') AS review_comment_title,
  nullif(r.review_comment_message, '') AS review_comment_message, r.review_creation_date, r.review_answer_timestamp,
  r.has_review_comment, r.is_low_review, r.is_high_review, o.customer_id, c.customer_unique_id, o.order_status,
  o.delivery_delay_days, o.delivery_time_days, o.is_late_delivery, o.is_on_time_delivery, o.purchase_year_month,
  c.customer_city, c.customer_state
FROM {ns}.reviews r
LEFT JOIN {ns}.orders o ON r.order_id = o.order_id
LEFT JOIN {ns}.customers c ON o.customer_id = c.customer_id""",
    "executive_kpis": f"""
SELECT {_ORDERS} AS total_orders, {_money("coalesce(sum(total_revenue), 0)")} AS total_revenue,
  {_money("coalesce(sum(total_freight), 0)")} AS total_freight,
  {_money("coalesce(sum(total_order_value), 0)")} AS gmv,
  {_mean_money("sum(total_revenue)", _ORDERS)} AS average_order_value,
  round(avg(review_score), 2) AS average_review_score,
  {_percentage("sum(is_late_delivery)", "count(*)")} AS late_delivery_percentage,
  {_percentage("sum(is_on_time_delivery)", "count(*)")} AS on_time_delivery_percentage,
  {_percentage("sum(is_low_review)", "count(is_low_review)")} AS low_review_percentage
FROM {{ns}}.fact_orders WHERE order_status = 'delivered'""",
    "monthly_revenue": f"""
SELECT purchase_year_month, min(CAST(order_purchase_timestamp AS DATE)) AS month_start_date,
  {_ORDERS} AS total_orders, {_money("sum(price)")} AS total_revenue, {_money("sum(freight_value)")} AS total_freight,
  {_money("sum(item_total_value)")} AS gmv, {_mean_money("sum(price)", _ORDERS)} AS average_order_value
FROM {{ns}}.fact_order_items WHERE order_status = 'delivered'
GROUP BY purchase_year_month ORDER BY purchase_year_month""",
    "category_performance": f"""
SELECT product_category_name_english, {_ORDERS} AS total_orders, count(*) AS total_items_sold,
  {_money("sum(price)")} AS total_revenue, {_money("sum(freight_value)")} AS total_freight,
  {_mean_money("sum(price)", "count(*)")} AS average_item_price,
  {_mean_money("sum(price)", _ORDERS)} AS average_order_value
FROM {{ns}}.fact_order_items WHERE order_status = 'delivered'
GROUP BY product_category_name_english ORDER BY total_revenue DESC NULLS LAST, product_category_name_english NULLS LAST""",
    "revenue_by_customer_state": f"""
SELECT customer_state, {_ORDERS} AS total_orders, count(DISTINCT customer_unique_id) AS unique_customers,
  {_money("sum(total_revenue)")} AS total_revenue, {_money("sum(total_freight)")} AS total_freight,
  {_mean_money("sum(total_revenue)", _ORDERS)} AS average_order_value,
  round(avg(review_score), 2) AS average_review_score
FROM {{ns}}.fact_orders WHERE order_status = 'delivered'
GROUP BY customer_state ORDER BY total_revenue DESC NULLS FIRST, customer_state NULLS LAST""",
    "delivery_performance_by_state": f"""
SELECT customer_state, {_ORDERS} AS delivered_orders,
  {_mean("delivery_time_days")} AS average_delivery_time_days,
  {_mean("estimated_delivery_time_days")} AS average_estimated_delivery_time_days,
  {_mean("delivery_delay_days")} AS average_delay_days,
  {_percentage("sum(is_late_delivery)", _ORDERS)} AS late_delivery_percentage,
  {_percentage("sum(is_on_time_delivery)", _ORDERS)} AS on_time_delivery_percentage,
  round(avg(review_score), 2) AS average_review_score
FROM {{ns}}.fact_orders WHERE is_delivered
GROUP BY customer_state ORDER BY late_delivery_percentage DESC NULLS FIRST, customer_state NULLS LAST""",
    "review_delay_impact": f"""
SELECT delay_bucket, count(*) AS total_reviews, {_mean("review_score")} AS average_review_score,
  {_percentage("sum(is_low_review)", "count(*)")} AS low_review_percentage,
  {_percentage("sum(is_high_review)", "count(*)")} AS high_review_percentage
FROM (SELECT *, CASE WHEN delivery_delay_days IS NULL THEN 'Unknown' WHEN delivery_delay_days <= 0 THEN 'On time / Early'
        WHEN delivery_delay_days <= 3 THEN '1-3 days late' WHEN delivery_delay_days <= 7 THEN '4-7 days late'
        WHEN delivery_delay_days <= 15 THEN '8-15 days late' ELSE 'More than 15 days late' END AS delay_bucket
      FROM {{ns}}.fact_reviews)
GROUP BY delay_bucket ORDER BY average_review_score DESC NULLS LAST, delay_bucket""",
}
