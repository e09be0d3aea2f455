-- cohort_retention: appended to clean_tables.sql.
, act AS (SELECT DISTINCT customer_unique_id, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS m
  FROM f_orders WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL),
fst AS (SELECT customer_unique_id, min(m) AS cohort FROM act GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS n FROM fst GROUP BY 1),
cnt AS (SELECT f.cohort, CAST(date_diff('month', f.cohort, a.m) AS INTEGER) AS k, count(*) AS c
  FROM act a JOIN fst f ON a.customer_unique_id IS NOT DISTINCT FROM f.customer_unique_id GROUP BY 1, 2)
SELECT strftime(cnt.cohort, '%Y-%m') AS cohort_month, k AS months_since_first, CAST(n AS BIGINT) AS cohort_size,
  CAST(c AS BIGINT) AS active_customers,
  CASE WHEN n > 0 THEN ((2 * CAST(c AS HUGEINT) * 10000 + n) // (2 * n)) / 100.0 END AS retention_percentage
FROM cnt JOIN sizes ON cnt.cohort = sizes.cohort ORDER BY cohort_month, months_since_first
