-- Cleaned marketplace tables and star-schema facts, written for DuckDB over
-- the raw tables. Each query file in this folder is appended to this WITH
-- list. Strip = Unicode white space at both ends; money = DECIMAL(18,2);
-- timestamps parse only from 'YYYY-MM-DD[ HH:MM:SS]'; day spans are floored. City folding
-- maps compatibility spaces to ' ', strips accents and drops what is left outside ASCII.
WITH
c_orders_typed AS (
  SELECT order_id, customer_id,
    lower(regexp_replace(order_status, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')) AS order_status,
    CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN try_cast(order_purchase_timestamp AS TIMESTAMP) END AS order_purchase_timestamp,
    CASE WHEN regexp_full_match(order_approved_at, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN try_cast(order_approved_at AS TIMESTAMP) END AS order_approved_at,
    CASE WHEN regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN try_cast(order_delivered_carrier_date AS TIMESTAMP) END AS order_delivered_carrier_date,
    CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN try_cast(order_delivered_customer_date AS TIMESTAMP) END AS order_delivered_customer_date,
    CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN try_cast(order_estimated_delivery_date AS TIMESTAMP) END AS order_estimated_delivery_date
  FROM (SELECT DISTINCT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
          order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
        FROM order_headers)
),
c_orders_spans AS (
  SELECT *,
    CAST(floor(date_diff('second', order_purchase_timestamp, order_delivered_customer_date) / 86400.0) AS INTEGER) AS delivery_time_days,
    CAST(floor(date_diff('second', order_purchase_timestamp, order_estimated_delivery_date) / 86400.0) AS INTEGER) AS estimated_delivery_time_days,
    CAST(floor(date_diff('second', order_estimated_delivery_date, order_delivered_customer_date) / 86400.0) AS INTEGER) AS delivery_delay_days,
    coalesce(order_status = 'delivered', false) AS is_delivered
  FROM c_orders_typed
),
c_orders AS (
  SELECT *,
    CASE WHEN is_delivered AND delivery_delay_days > 0 THEN 1 ELSE 0 END AS is_late_delivery,
    CASE WHEN is_delivered AND delivery_delay_days <= 0 THEN 1 ELSE 0 END AS is_on_time_delivery,
    CAST(year(order_purchase_timestamp) AS INTEGER) AS purchase_year,
    CAST(month(order_purchase_timestamp) AS INTEGER) AS purchase_month,
    strftime(order_purchase_timestamp, '%Y-%m') AS purchase_year_month
  FROM c_orders_spans
),
c_customers AS (
  SELECT customer_id, customer_unique_id,
    CASE WHEN try_cast(customer_zip_code_prefix AS DECIMAL(38,6)) = floor(try_cast(customer_zip_code_prefix AS DECIMAL(38,6)))
         THEN CAST(try_cast(customer_zip_code_prefix AS DECIMAL(38,6)) AS BIGINT) END AS customer_zip_code_prefix,
    regexp_replace(strip_accents(regexp_replace(lower(regexp_replace(customer_city, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')), '[\x{a0}\x{2000}-\x{200a}\x{202f}\x{205f}\x{3000}]', ' ', 'g')), '[^\x{00}-\x{7f}]', '', 'g') AS customer_city,
    upper(regexp_replace(customer_state, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')) AS customer_state
  FROM (SELECT DISTINCT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state FROM customers)
),
c_sellers AS (
  SELECT seller_id,
    CASE WHEN try_cast(seller_zip_code_prefix AS DECIMAL(38,6)) = floor(try_cast(seller_zip_code_prefix AS DECIMAL(38,6)))
         THEN CAST(try_cast(seller_zip_code_prefix AS DECIMAL(38,6)) AS BIGINT) END AS seller_zip_code_prefix,
    regexp_replace(strip_accents(regexp_replace(lower(regexp_replace(seller_city, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')), '[\x{a0}\x{2000}-\x{200a}\x{202f}\x{205f}\x{3000}]', ' ', 'g')), '[^\x{00}-\x{7f}]', '', 'g') AS seller_city,
    upper(regexp_replace(seller_state, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')) AS seller_state
  FROM (SELECT DISTINCT seller_id, seller_zip_code_prefix, seller_city, seller_state FROM sellers)
),
c_items_typed AS (
  SELECT order_id, order_item_id, product_id, seller_id,
    CASE WHEN regexp_full_match(shipping_limit_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN try_cast(shipping_limit_date AS TIMESTAMP) END AS shipping_limit_date,
    try_cast(price AS DECIMAL(18,2)) AS price,
    try_cast(freight_value AS DECIMAL(18,2)) AS freight_value
  FROM (SELECT DISTINCT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value FROM order_items)
),
c_items AS (
  SELECT *, CAST(price + freight_value AS DECIMAL(18,2)) AS item_total_value,
    CASE WHEN price <> 0 THEN CAST(freight_value AS DOUBLE) / CAST(price AS DOUBLE) END AS freight_percentage
  FROM c_items_typed WHERE price >= 0 AND freight_value >= 0
),
c_payments AS (
  SELECT order_id, payment_sequential,
    lower(regexp_replace(payment_type, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')) AS payment_type,
    payment_installments,
    try_cast(payment_value AS DECIMAL(18,2)) AS payment_value,
    CASE WHEN payment_installments > 1 THEN 1 ELSE 0 END AS is_installment_payment
  FROM (SELECT DISTINCT order_id, payment_sequential, payment_type, payment_installments, payment_value FROM payments)
  WHERE try_cast(payment_value AS DECIMAL(18,2)) >= 0
),
c_reviews_typed AS (
  SELECT review_id, order_id,
    CASE WHEN try_cast(review_score AS DECIMAL(38,6)) = floor(try_cast(review_score AS DECIMAL(38,6)))
         THEN CAST(try_cast(review_score AS DECIMAL(38,6)) AS INTEGER) END AS review_score,
    regexp_replace(coalesce(review_comment_title, ''), '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS review_comment_title,
    regexp_replace(coalesce(review_comment_message, ''), '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS review_comment_message,
    CASE WHEN regexp_full_match(review_creation_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN try_cast(review_creation_date AS TIMESTAMP) END AS review_creation_date,
    CASE WHEN regexp_full_match(review_answer_timestamp, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN try_cast(review_answer_timestamp AS TIMESTAMP) END AS review_answer_timestamp
  FROM (SELECT DISTINCT review_id, order_id, review_score, review_comment_title, review_comment_message, review_creation_date, review_answer_timestamp FROM reviews)
),
c_reviews AS (
  SELECT *,
    CASE WHEN length(review_comment_message) > 0 THEN 1 ELSE 0 END AS has_review_comment,
    CASE WHEN review_score <= 2 THEN 1 ELSE 0 END AS is_low_review,
    CASE WHEN review_score >= 4 THEN 1 ELSE 0 END AS is_high_review
  FROM c_reviews_typed
),
c_categories AS (
  SELECT
    lower(regexp_replace(product_category_name, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')) AS product_category_name,
    replace(lower(regexp_replace(product_category_name_english, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')), '_', ' ') AS product_category_name_english
  FROM (SELECT DISTINCT product_category_name, product_category_name_english FROM product_categories)
),
c_products_typed AS (
  SELECT product_id,
    lower(regexp_replace(coalesce(product_category_name, 'unknown'), '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')) AS product_category_name,
    product_name_lenght, product_description_lenght, product_photos_qty, product_weight_g,
    product_length_cm, product_height_cm, product_width_cm
  FROM (SELECT DISTINCT * FROM products)
),
c_products AS (
  SELECT p.product_id, p.product_category_name, p.product_name_lenght, p.product_description_lenght,
    p.product_photos_qty, p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm,
    coalesce(c.product_category_name_english, 'unknown') AS product_category_name_english,
    p.product_length_cm * p.product_height_cm * p.product_width_cm AS product_volume_cm3
  FROM c_products_typed p LEFT JOIN c_categories c ON p.product_category_name = c.product_category_name
),
f_order_items AS (
  SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, o.customer_id, c.customer_unique_id,
    o.order_status, o.order_purchase_timestamp, o.order_approved_at, o.order_delivered_carrier_date,
    o.order_delivered_customer_date, o.order_estimated_delivery_date, o.purchase_year, o.purchase_month,
    o.purchase_year_month, i.price, i.freight_value, i.item_total_value, i.freight_percentage,
    p.product_category_name, p.product_category_name_english, s.seller_city, s.seller_state,
    c.customer_city, c.customer_state, o.delivery_time_days, o.estimated_delivery_time_days,
    o.delivery_delay_days, o.is_delivered, o.is_late_delivery, o.is_on_time_delivery
  FROM c_items i
  LEFT JOIN c_orders o ON i.order_id = o.order_id
  LEFT JOIN c_customers c ON o.customer_id = c.customer_id
  LEFT JOIN c_products p ON i.product_id = p.product_id
  LEFT JOIN c_sellers s ON i.seller_id = s.seller_id
),
f_orders AS (
  SELECT o.order_id, o.customer_id, c.customer_unique_id, o.order_status, o.order_purchase_timestamp,
    o.order_approved_at, o.order_delivered_carrier_date, o.order_delivered_customer_date,
    o.order_estimated_delivery_date, o.purchase_year, o.purchase_month, o.purchase_year_month,
    o.delivery_time_days, o.estimated_delivery_time_days, o.delivery_delay_days, o.is_delivered,
    o.is_late_delivery, o.is_on_time_delivery, c.customer_city, c.customer_state,
    CAST(coalesce(it.total_revenue, 0) AS DECIMAL(18,2)) AS total_revenue,
    CAST(coalesce(it.total_freight, 0) AS DECIMAL(18,2)) AS total_freight,
    CAST(coalesce(it.total_order_value, 0) AS DECIMAL(18,2)) AS total_order_value,
    CAST(coalesce(it.total_items, 0) AS BIGINT) AS total_items,
    rv.review_score, rv.is_low_review, rv.is_high_review, rv.has_review_comment
  FROM c_orders o
  LEFT JOIN c_customers c ON o.customer_id = c.customer_id
  LEFT JOIN (SELECT order_id, sum(price) AS total_revenue, sum(freight_value) AS total_freight,
               sum(item_total_value) AS total_order_value, count(*) AS total_items
             FROM c_items GROUP BY order_id) it ON o.order_id = it.order_id
  LEFT JOIN (SELECT order_id, avg(review_score) AS review_score, max(is_low_review) AS is_low_review,
               max(is_high_review) AS is_high_review, max(has_review_comment) AS has_review_comment
             FROM c_reviews GROUP BY order_id) rv ON o.order_id = rv.order_id
),
f_payments AS (
  SELECT p.order_id, p.payment_sequential, p.payment_type, p.payment_installments, p.payment_value,
    p.is_installment_payment, o.customer_id, c.customer_unique_id, o.order_status,
    o.order_purchase_timestamp, o.purchase_year, o.purchase_month, o.purchase_year_month
  FROM c_payments p
  LEFT JOIN c_orders o ON p.order_id = o.order_id
  LEFT JOIN c_customers c ON o.customer_id = c.customer_id
),
f_reviews AS (
  SELECT r.review_id, r.order_id, r.review_score, nullif(r.review_comment_title, '') AS review_comment_title,
    nullif(r.review_comment_message, '') AS review_comment_message, r.review_creation_date,
    r.review_answer_timestamp, r.has_review_comment, r.is_low_review, r.is_high_review,
    o.customer_id, c.customer_unique_id, o.order_status, o.delivery_delay_days, o.delivery_time_days,
    o.is_late_delivery, o.is_on_time_delivery, o.purchase_year_month, c.customer_city, c.customer_state
  FROM c_reviews r
  LEFT JOIN c_orders o ON r.order_id = o.order_id
  LEFT JOIN c_customers c ON o.customer_id = c.customer_id
)
