-- order_approval_lag: appended to clean_tables.sql.
, r AS (SELECT order_status,
    CAST(epoch(order_approved_at) - epoch(order_purchase_timestamp) AS BIGINT) AS span FROM f_orders),
a AS (SELECT order_status, count(*) AS n, count(span) AS timed, sum(span) AS secs,
    count(CASE WHEN span <= 3600 THEN 1 END) AS within_hour FROM r GROUP BY 1)
SELECT order_status, CAST(n AS BIGINT) AS total_orders, CAST(timed AS BIGINT) AS approved_orders,
  CASE WHEN timed > 0 THEN sign(CAST(secs AS HUGEINT))
    * ((2 * abs(CAST(secs AS HUGEINT) * 100) + timed * 3600) // (2 * timed * 3600)) / 100.0 END AS average_approval_hours,
  CASE WHEN timed > 0 THEN ((2 * CAST(within_hour AS HUGEINT) * 10000 + timed) // (2 * timed)) / 100.0 END
    AS approved_within_hour_percentage
FROM a ORDER BY total_orders DESC, order_status NULLS LAST
