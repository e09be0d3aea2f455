-- delivery_performance_by_state: appended to clean_tables.sql.
, a AS (SELECT customer_state, count(DISTINCT order_id) AS o,
    sum(delivery_time_days) AS t, count(delivery_time_days) AS tn, sum(estimated_delivery_time_days) AS e,
    count(estimated_delivery_time_days) AS en, sum(delivery_delay_days) AS dl, count(delivery_delay_days) AS dn,
    sum(is_late_delivery) AS late, sum(is_on_time_delivery) AS ont, avg(review_score) AS sc
  FROM f_orders WHERE is_delivered GROUP BY 1),
b AS (SELECT customer_state, CAST(o AS BIGINT) AS delivered_orders, CASE WHEN (tn) > 0 THEN sign(CAST((t) * 100 AS HUGEINT)) * ((2 * abs(CAST((t) * 100 AS HUGEINT)) + (tn)) // (2 * (tn))) / 100.0 END AS average_delivery_time_days,
  CASE WHEN (en) > 0 THEN sign(CAST((e) * 100 AS HUGEINT)) * ((2 * abs(CAST((e) * 100 AS HUGEINT)) + (en)) // (2 * (en))) / 100.0 END AS average_estimated_delivery_time_days, CASE WHEN (dn) > 0 THEN sign(CAST((dl) * 100 AS HUGEINT)) * ((2 * abs(CAST((dl) * 100 AS HUGEINT)) + (dn)) // (2 * (dn))) / 100.0 END AS average_delay_days,
  CASE WHEN (o) > 0 THEN sign(CAST((late) * 10000 AS HUGEINT)) * ((2 * abs(CAST((late) * 10000 AS HUGEINT)) + (o)) // (2 * (o))) / 100.0 END AS late_delivery_percentage, CASE WHEN (o) > 0 THEN sign(CAST((ont) * 10000 AS HUGEINT)) * ((2 * abs(CAST((ont) * 10000 AS HUGEINT)) + (o)) // (2 * (o))) / 100.0 END AS on_time_delivery_percentage,
  round(sc, 2) AS average_review_score FROM a)
SELECT * FROM b ORDER BY late_delivery_percentage DESC NULLS FIRST, customer_state NULLS LAST
