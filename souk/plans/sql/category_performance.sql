-- category_performance: appended to clean_tables.sql.
, a AS (SELECT product_category_name_english, count(DISTINCT order_id) AS o, count(*) AS items,
    sum(price) AS rev, sum(freight_value) AS fr
  FROM f_order_items WHERE order_status = 'delivered' GROUP BY 1),
b AS (SELECT product_category_name_english, CAST(o AS BIGINT) AS total_orders, CAST(items AS BIGINT) AS total_items_sold,
  CAST(round(rev, 2) AS DOUBLE) AS total_revenue, CAST(round(fr, 2) AS DOUBLE) AS total_freight, CASE WHEN (items) > 0 THEN sign(CAST((rev) * 100 AS HUGEINT)) * ((2 * abs(CAST((rev) * 100 AS HUGEINT)) + (items)) // (2 * (items))) / 100.0 END AS average_item_price,
  CASE WHEN (o) > 0 THEN sign(CAST((rev) * 100 AS HUGEINT)) * ((2 * abs(CAST((rev) * 100 AS HUGEINT)) + (o)) // (2 * (o))) / 100.0 END AS average_order_value FROM a)
SELECT * FROM b ORDER BY total_revenue DESC, product_category_name_english NULLS LAST
