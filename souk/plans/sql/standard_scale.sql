-- standard_scale: appended to clean_tables.sql.
, pay AS (SELECT order_id, CAST(sum(payment_value) AS DOUBLE) AS total_payment_value,
    CAST(sum(payment_installments) AS DOUBLE) / count(payment_installments) AS avg_payment_installments,
    CAST(max(is_installment_payment) AS INTEGER) AS used_installment_payment
  FROM f_payments GROUP BY order_id),
basket AS (SELECT order_id, max(product_category_name_english) AS main_product_category,
    CAST(count(DISTINCT product_id) AS BIGINT) AS distinct_products, CAST(count(*) AS BIGINT) AS total_items,
    CAST(sum(price) AS DOUBLE) / count(price) AS avg_item_price,
    CAST(sum(freight_value) AS DOUBLE) / count(freight_value) AS avg_freight_value,
    CAST(sum(price) AS DOUBLE) AS item_revenue, CAST(sum(freight_value) AS DOUBLE) AS freight_revenue
  FROM f_order_items GROUP BY order_id),
dataset AS (SELECT o.order_id, o.customer_state, o.order_status, o.purchase_month, o.delivery_time_days,
    o.estimated_delivery_time_days, o.delivery_delay_days, o.is_late_delivery, o.is_on_time_delivery,
    CAST(o.total_revenue AS DOUBLE) AS total_revenue, CAST(o.total_freight AS DOUBLE) AS total_freight,
    CAST(o.total_order_value AS DOUBLE) AS total_order_value, o.total_items AS order_total_items,
    o.review_score, o.is_low_review, b.main_product_category, b.distinct_products, b.total_items,
    b.avg_item_price, b.avg_freight_value, b.item_revenue, b.freight_revenue, p.total_payment_value,
    p.avg_payment_installments, p.used_installment_payment
  FROM f_orders o LEFT JOIN basket b ON o.order_id = b.order_id LEFT JOIN pay p ON o.order_id = p.order_id
  WHERE o.order_status = 'delivered' AND o.review_score IS NOT NULL AND o.is_low_review IS NOT NULL),
meds AS (SELECT
  median(CAST(purchase_month AS DOUBLE)) AS m_purchase_month,
  median(CAST(delivery_time_days AS DOUBLE)) AS m_delivery_time_days,
  median(CAST(estimated_delivery_time_days AS DOUBLE)) AS m_estimated_delivery_time_days,
  median(CAST(delivery_delay_days AS DOUBLE)) AS m_delivery_delay_days,
  median(CAST(is_late_delivery AS DOUBLE)) AS m_is_late_delivery,
  median(CAST(is_on_time_delivery AS DOUBLE)) AS m_is_on_time_delivery,
  median(CAST(total_revenue AS DOUBLE)) AS m_total_revenue,
  median(CAST(total_freight AS DOUBLE)) AS m_total_freight,
  median(CAST(total_order_value AS DOUBLE)) AS m_total_order_value,
  median(CAST(order_total_items AS DOUBLE)) AS m_order_total_items,
  median(CAST(distinct_products AS DOUBLE)) AS m_distinct_products,
  median(CAST(total_items AS DOUBLE)) AS m_total_items,
  median(CAST(avg_item_price AS DOUBLE)) AS m_avg_item_price,
  median(CAST(avg_freight_value AS DOUBLE)) AS m_avg_freight_value,
  median(CAST(item_revenue AS DOUBLE)) AS m_item_revenue,
  median(CAST(freight_revenue AS DOUBLE)) AS m_freight_revenue,
  median(CAST(total_payment_value AS DOUBLE)) AS m_total_payment_value,
  median(CAST(avg_payment_installments AS DOUBLE)) AS m_avg_payment_installments,
  median(CAST(used_installment_payment AS DOUBLE)) AS m_used_installment_payment
  FROM dataset),
imputed AS (SELECT
  coalesce(CAST(purchase_month AS DOUBLE), m_purchase_month) AS purchase_month,
  coalesce(CAST(delivery_time_days AS DOUBLE), m_delivery_time_days) AS delivery_time_days,
  coalesce(CAST(estimated_delivery_time_days AS DOUBLE), m_estimated_delivery_time_days) AS estimated_delivery_time_days,
  coalesce(CAST(delivery_delay_days AS DOUBLE), m_delivery_delay_days) AS delivery_delay_days,
  coalesce(CAST(is_late_delivery AS DOUBLE), m_is_late_delivery) AS is_late_delivery,
  coalesce(CAST(is_on_time_delivery AS DOUBLE), m_is_on_time_delivery) AS is_on_time_delivery,
  coalesce(CAST(total_revenue AS DOUBLE), m_total_revenue) AS total_revenue,
  coalesce(CAST(total_freight AS DOUBLE), m_total_freight) AS total_freight,
  coalesce(CAST(total_order_value AS DOUBLE), m_total_order_value) AS total_order_value,
  coalesce(CAST(order_total_items AS DOUBLE), m_order_total_items) AS order_total_items,
  coalesce(CAST(distinct_products AS DOUBLE), m_distinct_products) AS distinct_products,
  coalesce(CAST(total_items AS DOUBLE), m_total_items) AS total_items,
  coalesce(CAST(avg_item_price AS DOUBLE), m_avg_item_price) AS avg_item_price,
  coalesce(CAST(avg_freight_value AS DOUBLE), m_avg_freight_value) AS avg_freight_value,
  coalesce(CAST(item_revenue AS DOUBLE), m_item_revenue) AS item_revenue,
  coalesce(CAST(freight_revenue AS DOUBLE), m_freight_revenue) AS freight_revenue,
  coalesce(CAST(total_payment_value AS DOUBLE), m_total_payment_value) AS total_payment_value,
  coalesce(CAST(avg_payment_installments AS DOUBLE), m_avg_payment_installments) AS avg_payment_installments,
  coalesce(CAST(used_installment_payment AS DOUBLE), m_used_installment_payment) AS used_installment_payment
  FROM dataset, meds)
SELECT 'purchase_month' AS feature, avg(purchase_month) AS mean, coalesce(stddev_pop(purchase_month), 0.0) AS std FROM imputed
UNION ALL
SELECT 'delivery_time_days' AS feature, avg(delivery_time_days) AS mean, coalesce(stddev_pop(delivery_time_days), 0.0) AS std FROM imputed
UNION ALL
SELECT 'estimated_delivery_time_days' AS feature, avg(estimated_delivery_time_days) AS mean, coalesce(stddev_pop(estimated_delivery_time_days), 0.0) AS std FROM imputed
UNION ALL
SELECT 'delivery_delay_days' AS feature, avg(delivery_delay_days) AS mean, coalesce(stddev_pop(delivery_delay_days), 0.0) AS std FROM imputed
UNION ALL
SELECT 'is_late_delivery' AS feature, avg(is_late_delivery) AS mean, coalesce(stddev_pop(is_late_delivery), 0.0) AS std FROM imputed
UNION ALL
SELECT 'is_on_time_delivery' AS feature, avg(is_on_time_delivery) AS mean, coalesce(stddev_pop(is_on_time_delivery), 0.0) AS std FROM imputed
UNION ALL
SELECT 'total_revenue' AS feature, avg(total_revenue) AS mean, coalesce(stddev_pop(total_revenue), 0.0) AS std FROM imputed
UNION ALL
SELECT 'total_freight' AS feature, avg(total_freight) AS mean, coalesce(stddev_pop(total_freight), 0.0) AS std FROM imputed
UNION ALL
SELECT 'total_order_value' AS feature, avg(total_order_value) AS mean, coalesce(stddev_pop(total_order_value), 0.0) AS std FROM imputed
UNION ALL
SELECT 'order_total_items' AS feature, avg(order_total_items) AS mean, coalesce(stddev_pop(order_total_items), 0.0) AS std FROM imputed
UNION ALL
SELECT 'distinct_products' AS feature, avg(distinct_products) AS mean, coalesce(stddev_pop(distinct_products), 0.0) AS std FROM imputed
UNION ALL
SELECT 'total_items' AS feature, avg(total_items) AS mean, coalesce(stddev_pop(total_items), 0.0) AS std FROM imputed
UNION ALL
SELECT 'avg_item_price' AS feature, avg(avg_item_price) AS mean, coalesce(stddev_pop(avg_item_price), 0.0) AS std FROM imputed
UNION ALL
SELECT 'avg_freight_value' AS feature, avg(avg_freight_value) AS mean, coalesce(stddev_pop(avg_freight_value), 0.0) AS std FROM imputed
UNION ALL
SELECT 'item_revenue' AS feature, avg(item_revenue) AS mean, coalesce(stddev_pop(item_revenue), 0.0) AS std FROM imputed
UNION ALL
SELECT 'freight_revenue' AS feature, avg(freight_revenue) AS mean, coalesce(stddev_pop(freight_revenue), 0.0) AS std FROM imputed
UNION ALL
SELECT 'total_payment_value' AS feature, avg(total_payment_value) AS mean, coalesce(stddev_pop(total_payment_value), 0.0) AS std FROM imputed
UNION ALL
SELECT 'avg_payment_installments' AS feature, avg(avg_payment_installments) AS mean, coalesce(stddev_pop(avg_payment_installments), 0.0) AS std FROM imputed
UNION ALL
SELECT 'used_installment_payment' AS feature, avg(used_installment_payment) AS mean, coalesce(stddev_pop(used_installment_payment), 0.0) AS std FROM imputed
