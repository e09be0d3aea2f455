-- revenue_by_customer_state: appended to clean_tables.sql.
, a AS (SELECT customer_state, count(DISTINCT order_id) AS o, count(DISTINCT customer_unique_id) AS people,
    sum(total_revenue) AS rev, sum(total_freight) AS fr, avg(review_score) AS sc
  FROM f_orders WHERE order_status = 'delivered' GROUP BY 1)
SELECT customer_state, CAST(o AS BIGINT) AS total_orders, CAST(people AS BIGINT) AS unique_customers,
  CAST(round(rev, 2) AS DOUBLE) AS total_revenue, CAST(round(fr, 2) AS DOUBLE) AS total_freight, CASE WHEN (o) > 0 THEN sign(CAST((rev) * 100 AS HUGEINT)) * ((2 * abs(CAST((rev) * 100 AS HUGEINT)) + (o)) // (2 * (o))) / 100.0 END AS average_order_value,
  round(sc, 2) AS average_review_score
FROM a ORDER BY total_revenue DESC NULLS FIRST, customer_state NULLS LAST
