-- transit_route_performance: appended to clean_tables.sql.
, pairs AS (SELECT DISTINCT i.order_id, s.seller_state FROM c_items i LEFT JOIN c_sellers s ON i.seller_id = s.seller_id),
rows AS (SELECT o.order_id, p.seller_state, c.customer_state, o.is_late_delivery,
    date_diff('second', o.order_purchase_timestamp, o.order_delivered_carrier_date) AS dispatch,
    date_diff('second', o.order_delivered_carrier_date, o.order_delivered_customer_date) AS transit
  FROM c_orders o LEFT JOIN pairs p ON o.order_id = p.order_id LEFT JOIN c_customers c ON o.customer_id = c.customer_id
  WHERE o.order_status = 'delivered'),
a AS (SELECT seller_state, customer_state, count(DISTINCT order_id) AS o, count(*) AS n, sum(is_late_delivery) AS late,
    sum(dispatch) AS d, count(dispatch) * 86400 AS dn, sum(transit) AS t, count(transit) * 86400 AS tn
  FROM rows GROUP BY ALL)
SELECT seller_state, customer_state, o AS delivered_orders,
  CASE WHEN dn > 0 THEN sign(d) * ((2 * abs(CAST(d * 100 AS HUGEINT)) + dn) // (2 * dn)) / 100.0 END AS average_dispatch_days,
  CASE WHEN tn > 0 THEN sign(t) * ((2 * abs(CAST(t * 100 AS HUGEINT)) + tn) // (2 * tn)) / 100.0 END AS average_transit_days,
  CASE WHEN n > 0 THEN (2 * CAST(late * 10000 AS HUGEINT) + n) // (2 * n) / 100.0 END AS late_delivery_percentage
FROM a
