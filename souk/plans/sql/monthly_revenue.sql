-- monthly_revenue: appended to clean_tables.sql.
, a AS (SELECT purchase_year_month, min(CAST(order_purchase_timestamp AS DATE)) AS month_start_date,
    count(DISTINCT order_id) AS o, sum(price) AS rev, sum(freight_value) AS fr, sum(item_total_value) AS gmv
  FROM f_order_items WHERE order_status = 'delivered' GROUP BY 1)
SELECT purchase_year_month, month_start_date, CAST(o AS BIGINT) AS total_orders, CAST(round(rev, 2) AS DOUBLE) AS total_revenue,
  CAST(round(fr, 2) AS DOUBLE) AS total_freight, CAST(round(gmv, 2) AS DOUBLE) AS gmv, CASE WHEN (o) > 0 THEN sign(CAST((rev) * 100 AS HUGEINT)) * ((2 * abs(CAST((rev) * 100 AS HUGEINT)) + (o)) // (2 * (o))) / 100.0 END AS average_order_value
FROM a ORDER BY purchase_year_month
