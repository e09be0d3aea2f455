-- impute_mode: appended to clean_tables.sql.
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
SELECT 'customer_state' AS feature, (SELECT customer_state FROM dataset WHERE customer_state IS NOT NULL GROUP BY customer_state
  ORDER BY count(*) DESC, customer_state LIMIT 1) AS mode
UNION ALL
SELECT 'main_product_category' AS feature, (SELECT main_product_category FROM dataset WHERE main_product_category IS NOT NULL GROUP BY main_product_category
  ORDER BY count(*) DESC, main_product_category LIMIT 1) AS mode
