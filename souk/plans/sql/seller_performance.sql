-- seller_performance: appended to clean_tables.sql.
, a AS (SELECT seller_id, count(DISTINCT order_id) AS o, count(*) AS n, sum(price) AS rev
  FROM f_order_items WHERE order_status = 'delivered' GROUP BY 1),
t AS (SELECT sum(price) AS total FROM f_order_items WHERE order_status = 'delivered')
SELECT seller_id, CAST(o AS BIGINT) AS delivered_orders, CAST(n AS BIGINT) AS items_sold, CAST(round(rev, 2) AS DOUBLE) AS total_revenue,
  CASE WHEN (CAST(nullif(total, 0) * 100 AS HUGEINT)) > 0 THEN sign(CAST((rev * 100) * 10000 AS HUGEINT)) * ((2 * abs(CAST((rev * 100) * 10000 AS HUGEINT)) + (CAST(nullif(total, 0) * 100 AS HUGEINT))) // (2 * (CAST(nullif(total, 0) * 100 AS HUGEINT)))) / 100.0 END AS revenue_share_percentage
FROM a, t ORDER BY total_revenue DESC, seller_id
