-- freight_cost_by_route: appended to clean_tables.sql.
, a AS (SELECT customer_state, seller_state = customer_state AS same_state_shipping, count(*) AS n,
    count(DISTINCT order_id) AS o, sum(freight_value) AS fr, sum(price) AS pr, count(freight_value) AS fr_n
  FROM f_order_items WHERE order_status = 'delivered' GROUP BY 1, 2)
SELECT customer_state, same_state_shipping, CAST(n AS BIGINT) AS total_items, CAST(o AS BIGINT) AS total_orders,
  CAST(round(fr, 2) AS DOUBLE) AS total_freight, CAST(round(pr, 2) AS DOUBLE) AS total_price,
  CASE WHEN pr <> 0 THEN sign(CAST(fr * 100 * 10000 AS HUGEINT))
    * ((2 * abs(CAST(fr * 100 * 10000 AS HUGEINT)) + CAST(pr * 100 AS HUGEINT)) // (2 * CAST(pr * 100 AS HUGEINT))) / 100.0 END
    AS freight_share_percentage,
  CASE WHEN (fr_n) > 0 THEN sign(CAST((fr) * 100 AS HUGEINT)) * ((2 * abs(CAST((fr) * 100 AS HUGEINT)) + (fr_n)) // (2 * (fr_n))) / 100.0 END AS average_freight_per_item
FROM a ORDER BY customer_state NULLS LAST, same_state_shipping NULLS LAST
