-- delivery_delay_by_product_category: appended to clean_tables.sql.
, a AS (SELECT product_category_name_english, count(DISTINCT order_id) AS o,
    sum(delivery_time_days) AS t, count(delivery_time_days) AS tn, sum(delivery_delay_days) AS dl,
    count(delivery_delay_days) AS dn, sum(is_late_delivery) AS late
  FROM f_order_items WHERE is_delivered GROUP BY 1 HAVING count(DISTINCT order_id) >= 100),
b AS (SELECT product_category_name_english, CAST(o AS BIGINT) AS total_orders, CASE WHEN (tn) > 0 THEN sign(CAST((t) * 100 AS HUGEINT)) * ((2 * abs(CAST((t) * 100 AS HUGEINT)) + (tn)) // (2 * (tn))) / 100.0 END AS average_delivery_time_days,
  CASE WHEN (dn) > 0 THEN sign(CAST((dl) * 100 AS HUGEINT)) * ((2 * abs(CAST((dl) * 100 AS HUGEINT)) + (dn)) // (2 * (dn))) / 100.0 END AS average_delay_days, CASE WHEN (o) > 0 THEN sign(CAST((late) * 10000 AS HUGEINT)) * ((2 * abs(CAST((late) * 10000 AS HUGEINT)) + (o)) // (2 * (o))) / 100.0 END AS late_delivery_percentage FROM a)
SELECT * FROM b ORDER BY late_delivery_percentage DESC NULLS FIRST, product_category_name_english NULLS LAST LIMIT 20
