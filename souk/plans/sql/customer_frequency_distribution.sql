-- customer_frequency_distribution: appended to clean_tables.sql.
, p AS (SELECT customer_unique_id, count(DISTINCT order_id) AS k FROM f_orders
  WHERE order_status = 'delivered' GROUP BY 1)
SELECT CAST(k AS BIGINT) AS total_orders, CAST(count(*) AS BIGINT) AS customer_count FROM p GROUP BY k ORDER BY k
