-- raw_source_check: appended to clean_tables.sql.
, final AS (
SELECT 'customers' AS source_name, true AS is_present, CAST((SELECT count(*) FROM customers) AS BIGINT) AS row_count,
  CAST((SELECT count(*) FROM (DESCRIBE customers)) AS INTEGER) AS column_count,
  (SELECT list(column_name) FROM (DESCRIBE customers)) AS column_names
UNION ALL
SELECT 'geolocation' AS source_name, true AS is_present, CAST((SELECT count(*) FROM geolocation) AS BIGINT) AS row_count,
  CAST((SELECT count(*) FROM (DESCRIBE geolocation)) AS INTEGER) AS column_count,
  (SELECT list(column_name) FROM (DESCRIBE geolocation)) AS column_names
UNION ALL
SELECT 'order_items' AS source_name, true AS is_present, CAST((SELECT count(*) FROM order_items) AS BIGINT) AS row_count,
  CAST((SELECT count(*) FROM (DESCRIBE order_items)) AS INTEGER) AS column_count,
  (SELECT list(column_name) FROM (DESCRIBE order_items)) AS column_names
UNION ALL
SELECT 'payments' AS source_name, true AS is_present, CAST((SELECT count(*) FROM payments) AS BIGINT) AS row_count,
  CAST((SELECT count(*) FROM (DESCRIBE payments)) AS INTEGER) AS column_count,
  (SELECT list(column_name) FROM (DESCRIBE payments)) AS column_names
UNION ALL
SELECT 'reviews' AS source_name, true AS is_present, CAST((SELECT count(*) FROM reviews) AS BIGINT) AS row_count,
  CAST((SELECT count(*) FROM (DESCRIBE reviews)) AS INTEGER) AS column_count,
  (SELECT list(column_name) FROM (DESCRIBE reviews)) AS column_names
UNION ALL
SELECT 'order_headers' AS source_name, true AS is_present, CAST((SELECT count(*) FROM order_headers) AS BIGINT) AS row_count,
  CAST((SELECT count(*) FROM (DESCRIBE order_headers)) AS INTEGER) AS column_count,
  (SELECT list(column_name) FROM (DESCRIBE order_headers)) AS column_names
UNION ALL
SELECT 'products' AS source_name, true AS is_present, CAST((SELECT count(*) FROM products) AS BIGINT) AS row_count,
  CAST((SELECT count(*) FROM (DESCRIBE products)) AS INTEGER) AS column_count,
  (SELECT list(column_name) FROM (DESCRIBE products)) AS column_names
UNION ALL
SELECT 'sellers' AS source_name, true AS is_present, CAST((SELECT count(*) FROM sellers) AS BIGINT) AS row_count,
  CAST((SELECT count(*) FROM (DESCRIBE sellers)) AS INTEGER) AS column_count,
  (SELECT list(column_name) FROM (DESCRIBE sellers)) AS column_names
UNION ALL
SELECT 'product_categories' AS source_name, true AS is_present, CAST((SELECT count(*) FROM product_categories) AS BIGINT) AS row_count,
  CAST((SELECT count(*) FROM (DESCRIBE product_categories)) AS INTEGER) AS column_count,
  (SELECT list(column_name) FROM (DESCRIBE product_categories)) AS column_names
)
SELECT * FROM final
