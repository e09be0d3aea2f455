-- seller_delivery_performance: appended to clean_tables.sql.
, sc AS (SELECT order_id, avg(review_score) AS s FROM f_orders GROUP BY order_id),
pp AS (SELECT seller_id, order_id, max(is_late_delivery) AS late FROM f_order_items WHERE order_status = 'delivered' GROUP BY 1, 2),
a AS (SELECT pp.seller_id, count(*) AS n, sum(late) AS late, avg(sc.s) AS s FROM pp LEFT JOIN sc ON pp.order_id = sc.order_id GROUP BY 1)
SELECT seller_id, CAST(n AS BIGINT) AS delivered_orders, CAST(late AS BIGINT) AS late_orders,
  CASE WHEN (n) > 0 THEN sign(CAST((late) * 10000 AS HUGEINT)) * ((2 * abs(CAST((late) * 10000 AS HUGEINT)) + (n)) // (2 * (n))) / 100.0 END AS late_order_percentage, round(s, 2) AS average_review_score
FROM a ORDER BY late_order_percentage DESC NULLS FIRST, seller_id
