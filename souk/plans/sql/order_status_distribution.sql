-- order_status_distribution: appended to clean_tables.sql.
, a AS (SELECT order_status, count(*) AS n FROM c_orders GROUP BY 1),
t AS (SELECT count(*) AS total FROM c_orders)
SELECT order_status, CAST(n AS BIGINT) AS total_orders, CASE WHEN (total) > 0 THEN sign(CAST((n) * 10000 AS HUGEINT)) * ((2 * abs(CAST((n) * 10000 AS HUGEINT)) + (total)) // (2 * (total))) / 100.0 END AS percentage
FROM a, t ORDER BY total_orders DESC, order_status NULLS LAST
