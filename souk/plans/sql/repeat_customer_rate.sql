-- repeat_customer_rate: appended to clean_tables.sql.
, p AS (SELECT customer_unique_id, count(DISTINCT order_id) AS k FROM f_orders
  WHERE order_status = 'delivered' GROUP BY 1),
a AS (SELECT count(*) AS total, count(*) FILTER (WHERE k > 1) AS rep FROM p)
SELECT CAST(total AS BIGINT) AS total_customers, CAST(rep AS BIGINT) AS repeat_customers,
  CASE WHEN (total) > 0 THEN sign(CAST((rep) * 10000 AS HUGEINT)) * ((2 * abs(CAST((rep) * 10000 AS HUGEINT)) + (total)) // (2 * (total))) / 100.0 END AS repeat_customer_percentage FROM a
