-- dim_date: appended to clean_tables.sql.
, d AS (SELECT DISTINCT CAST(order_purchase_timestamp AS DATE) AS date_key FROM c_orders
  WHERE order_purchase_timestamp IS NOT NULL)
SELECT date_key, CAST(year(date_key) AS INTEGER) AS year, CAST(month(date_key) AS INTEGER) AS month,
  CAST(day(date_key) AS INTEGER) AS day, strftime(date_key, '%Y-%m') AS year_month,
  rpad(monthname(date_key), 9, ' ') AS month_name, CAST(quarter(date_key) AS INTEGER) AS quarter FROM d
