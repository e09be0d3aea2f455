-- basket_size_distribution: appended to clean_tables.sql.
, a AS (SELECT total_items, count(DISTINCT order_id) AS o, coalesce(sum(total_revenue), 0) AS rev, coalesce(sum(total_freight), 0) AS fr,
    coalesce(sum(total_order_value), 0) AS gmv, avg(review_score) AS sc, count(*) AS n,
    sum(is_late_delivery) AS late, sum(is_on_time_delivery) AS ont, sum(is_low_review) AS low,
    count(is_low_review) AS low_n FROM f_orders WHERE order_status = 'delivered' GROUP BY 1),
t AS (SELECT count(DISTINCT order_id) AS all_o FROM f_orders WHERE order_status = 'delivered')
SELECT total_items, CAST(o AS BIGINT) AS total_orders, CAST(round(rev, 2) AS DOUBLE) AS total_revenue, CAST(round(fr, 2) AS DOUBLE) AS total_freight,
  CAST(round(gmv, 2) AS DOUBLE) AS gmv, CASE WHEN (o) > 0 THEN sign(CAST((rev) * 100 AS HUGEINT)) * ((2 * abs(CAST((rev) * 100 AS HUGEINT)) + (o)) // (2 * (o))) / 100.0 END AS average_order_value,
  round(sc, 2) AS average_review_score, CASE WHEN (n) > 0 THEN sign(CAST((late) * 10000 AS HUGEINT)) * ((2 * abs(CAST((late) * 10000 AS HUGEINT)) + (n)) // (2 * (n))) / 100.0 END AS late_delivery_percentage,
  CASE WHEN (n) > 0 THEN sign(CAST((ont) * 10000 AS HUGEINT)) * ((2 * abs(CAST((ont) * 10000 AS HUGEINT)) + (n)) // (2 * (n))) / 100.0 END AS on_time_delivery_percentage, CASE WHEN (low_n) > 0 THEN sign(CAST((low) * 10000 AS HUGEINT)) * ((2 * abs(CAST((low) * 10000 AS HUGEINT)) + (low_n)) // (2 * (low_n))) / 100.0 END AS low_review_percentage,
  CASE WHEN all_o > 0 THEN ((2 * CAST(o AS HUGEINT) * 10000 + all_o) // (2 * all_o)) / 100.0 END AS order_share_percentage
FROM a, t ORDER BY total_items NULLS LAST
