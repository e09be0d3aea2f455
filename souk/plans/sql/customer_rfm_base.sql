-- customer_rfm_base: appended to clean_tables.sql.
, anchor AS (SELECT max(CAST(order_purchase_timestamp AS DATE)) + 1 AS a FROM f_orders),
rfm_base AS (SELECT customer_unique_id, max(CAST(order_purchase_timestamp AS DATE)) AS last_purchase_date,
    CAST(count(DISTINCT order_id) AS BIGINT) AS frequency, CAST(round(sum(total_revenue), 2) AS DOUBLE) AS monetary
  FROM f_orders WHERE order_status = 'delivered' GROUP BY 1),
rfm_b AS (SELECT customer_unique_id, last_purchase_date, CAST(date_diff('day', last_purchase_date, a) AS INTEGER) AS recency_days,
    frequency, monetary FROM rfm_base, anchor)
SELECT * FROM rfm_b
