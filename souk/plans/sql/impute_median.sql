-- impute_median: appended to clean_tables.sql.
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
  WHERE o.order_status = 'delivered' AND o.review_score IS NOT NULL AND o.is_low_review IS NOT NULL)
SELECT 'purchase_month' AS feature, CAST(median(CAST(purchase_month AS DOUBLE)) AS DOUBLE) AS median FROM dataset
UNION ALL
SELECT 'delivery_time_days' AS feature, CAST(median(CAST(delivery_time_days AS DOUBLE)) AS DOUBLE) AS median FROM dataset
UNION ALL
SELECT 'estimated_delivery_time_days' AS feature, CAST(median(CAST(estimated_delivery_time_days AS DOUBLE)) AS DOUBLE) AS median FROM dataset
UNION ALL
SELECT 'delivery_delay_days' AS feature, CAST(median(CAST(delivery_delay_days AS DOUBLE)) AS DOUBLE) AS median FROM dataset
UNION ALL
SELECT 'is_late_delivery' AS feature, CAST(median(CAST(is_late_delivery AS DOUBLE)) AS DOUBLE) AS median FROM dataset
UNION ALL
SELECT 'is_on_time_delivery' AS feature, CAST(median(CAST(is_on_time_delivery AS DOUBLE)) AS DOUBLE) AS median FROM dataset
UNION ALL
SELECT 'total_revenue' AS feature, CAST(median(CAST(total_revenue AS DOUBLE)) AS DOUBLE) AS median FROM dataset
UNION ALL
SELECT 'total_freight' AS feature, CAST(median(CAST(total_freight AS DOUBLE)) AS DOUBLE) AS median FROM dataset
UNION ALL
SELECT 'total_order_value' AS feature, CAST(median(CAST(total_order_value AS DOUBLE)) AS DOUBLE) AS median FROM dataset
UNION ALL
SELECT 'order_total_items' AS feature, CAST(median(CAST(order_total_items AS DOUBLE)) AS DOUBLE) AS median FROM dataset
UNION ALL
SELECT 'distinct_products' AS feature, CAST(median(CAST(distinct_products AS DOUBLE)) AS DOUBLE) AS median FROM dataset
UNION ALL
SELECT 'total_items' AS feature, CAST(median(CAST(total_items AS DOUBLE)) AS DOUBLE) AS median FROM dataset
UNION ALL
SELECT 'avg_item_price' AS feature, CAST(median(CAST(avg_item_price AS DOUBLE)) AS DOUBLE) AS median FROM dataset
UNION ALL
SELECT 'avg_freight_value' AS feature, CAST(median(CAST(avg_freight_value AS DOUBLE)) AS DOUBLE) AS median FROM dataset
UNION ALL
SELECT 'item_revenue' AS feature, CAST(median(CAST(item_revenue AS DOUBLE)) AS DOUBLE) AS median FROM dataset
UNION ALL
SELECT 'freight_revenue' AS feature, CAST(median(CAST(freight_revenue AS DOUBLE)) AS DOUBLE) AS median FROM dataset
UNION ALL
SELECT 'total_payment_value' AS feature, CAST(median(CAST(total_payment_value AS DOUBLE)) AS DOUBLE) AS median FROM dataset
UNION ALL
SELECT 'avg_payment_installments' AS feature, CAST(median(CAST(avg_payment_installments AS DOUBLE)) AS DOUBLE) AS median FROM dataset
UNION ALL
SELECT 'used_installment_payment' AS feature, CAST(median(CAST(used_installment_payment AS DOUBLE)) AS DOUBLE) AS median FROM dataset
