-- category_seasonality: appended to clean_tables.sql.
, rows AS (SELECT * FROM f_order_items WHERE order_status = 'delivered' AND purchase_month IS NOT NULL),
pm AS (SELECT product_category_name_english AS cat, purchase_month AS m, count(DISTINCT order_id) AS o, sum(price) AS rev
  FROM rows GROUP BY 1, 2),
tot AS (SELECT product_category_name_english AS cat, sum(price) AS total FROM rows GROUP BY 1)
SELECT pm.cat AS product_category_name_english, pm.m AS month_of_year, CAST(o AS BIGINT) AS total_orders,
  CAST(round(rev, 2) AS DOUBLE) AS total_revenue,
  CASE WHEN total <> 0 THEN sign(CAST(rev * 100 * 10000 AS HUGEINT))
    * ((2 * abs(CAST(rev * 100 * 10000 AS HUGEINT)) + CAST(total * 100 AS HUGEINT)) // (2 * CAST(total * 100 AS HUGEINT))) / 100.0 END
    AS revenue_share_percentage
FROM pm JOIN tot ON pm.cat IS NOT DISTINCT FROM tot.cat ORDER BY pm.cat NULLS LAST, month_of_year
