-- raw_data_quality_summary: appended to clean_tables.sql.
, final AS (SELECT * FROM (
SELECT 'order_headers' AS table_name, CAST((SELECT count(*) FROM order_headers) AS BIGINT) AS row_count,
  CAST((SELECT count(*) FROM (DESCRIBE order_headers)) AS INTEGER) AS column_count,
  CAST((SELECT sum(n) FROM (UNPIVOT (SELECT * FROM (SELECT COLUMNS(*) IS NULL FROM order_headers)) ON COLUMNS(*) INTO NAME c VALUE n)) AS BIGINT) AS null_cells,
  CAST((SELECT count(*) FROM order_headers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_headers)) AS BIGINT) AS duplicate_rows
UNION ALL
SELECT 'customers' AS table_name, CAST((SELECT count(*) FROM customers) AS BIGINT) AS row_count,
  CAST((SELECT count(*) FROM (DESCRIBE customers)) AS INTEGER) AS column_count,
  CAST((SELECT sum(n) FROM (UNPIVOT (SELECT * FROM (SELECT COLUMNS(*) IS NULL FROM customers)) ON COLUMNS(*) INTO NAME c VALUE n)) AS BIGINT) AS null_cells,
  CAST((SELECT count(*) FROM customers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS BIGINT) AS duplicate_rows
UNION ALL
SELECT 'order_items' AS table_name, CAST((SELECT count(*) FROM order_items) AS BIGINT) AS row_count,
  CAST((SELECT count(*) FROM (DESCRIBE order_items)) AS INTEGER) AS column_count,
  CAST((SELECT sum(n) FROM (UNPIVOT (SELECT * FROM (SELECT COLUMNS(*) IS NULL FROM order_items)) ON COLUMNS(*) INTO NAME c VALUE n)) AS BIGINT) AS null_cells,
  CAST((SELECT count(*) FROM order_items) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) AS BIGINT) AS duplicate_rows
UNION ALL
SELECT 'payments' AS table_name, CAST((SELECT count(*) FROM payments) AS BIGINT) AS row_count,
  CAST((SELECT count(*) FROM (DESCRIBE payments)) AS INTEGER) AS column_count,
  CAST((SELECT sum(n) FROM (UNPIVOT (SELECT * FROM (SELECT COLUMNS(*) IS NULL FROM payments)) ON COLUMNS(*) INTO NAME c VALUE n)) AS BIGINT) AS null_cells,
  CAST((SELECT count(*) FROM payments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM payments)) AS BIGINT) AS duplicate_rows
UNION ALL
SELECT 'reviews' AS table_name, CAST((SELECT count(*) FROM reviews) AS BIGINT) AS row_count,
  CAST((SELECT count(*) FROM (DESCRIBE reviews)) AS INTEGER) AS column_count,
  CAST((SELECT sum(n) FROM (UNPIVOT (SELECT * FROM (SELECT COLUMNS(*) IS NULL FROM reviews)) ON COLUMNS(*) INTO NAME c VALUE n)) AS BIGINT) AS null_cells,
  CAST((SELECT count(*) FROM reviews) - (SELECT count(*) FROM (SELECT DISTINCT * FROM reviews)) AS BIGINT) AS duplicate_rows
UNION ALL
SELECT 'products' AS table_name, CAST((SELECT count(*) FROM products) AS BIGINT) AS row_count,
  CAST((SELECT count(*) FROM (DESCRIBE products)) AS INTEGER) AS column_count,
  CAST((SELECT sum(n) FROM (UNPIVOT (SELECT * FROM (SELECT COLUMNS(*) IS NULL FROM products)) ON COLUMNS(*) INTO NAME c VALUE n)) AS BIGINT) AS null_cells,
  CAST((SELECT count(*) FROM products) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) AS BIGINT) AS duplicate_rows
UNION ALL
SELECT 'product_categories' AS table_name, CAST((SELECT count(*) FROM product_categories) AS BIGINT) AS row_count,
  CAST((SELECT count(*) FROM (DESCRIBE product_categories)) AS INTEGER) AS column_count,
  CAST((SELECT sum(n) FROM (UNPIVOT (SELECT * FROM (SELECT COLUMNS(*) IS NULL FROM product_categories)) ON COLUMNS(*) INTO NAME c VALUE n)) AS BIGINT) AS null_cells,
  CAST((SELECT count(*) FROM product_categories) - (SELECT count(*) FROM (SELECT DISTINCT * FROM product_categories)) AS BIGINT) AS duplicate_rows
UNION ALL
SELECT 'sellers' AS table_name, CAST((SELECT count(*) FROM sellers) AS BIGINT) AS row_count,
  CAST((SELECT count(*) FROM (DESCRIBE sellers)) AS INTEGER) AS column_count,
  CAST((SELECT sum(n) FROM (UNPIVOT (SELECT * FROM (SELECT COLUMNS(*) IS NULL FROM sellers)) ON COLUMNS(*) INTO NAME c VALUE n)) AS BIGINT) AS null_cells,
  CAST((SELECT count(*) FROM sellers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sellers)) AS BIGINT) AS duplicate_rows
UNION ALL
SELECT 'geolocation' AS table_name, CAST((SELECT count(*) FROM geolocation) AS BIGINT) AS row_count,
  CAST((SELECT count(*) FROM (DESCRIBE geolocation)) AS INTEGER) AS column_count,
  CAST((SELECT sum(n) FROM (UNPIVOT (SELECT * FROM (SELECT COLUMNS(*) IS NULL FROM geolocation)) ON COLUMNS(*) INTO NAME c VALUE n)) AS BIGINT) AS null_cells,
  CAST((SELECT count(*) FROM geolocation) - (SELECT count(*) FROM (SELECT DISTINCT * FROM geolocation)) AS BIGINT) AS duplicate_rows
))
SELECT * FROM final
