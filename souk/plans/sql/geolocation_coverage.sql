-- geolocation_coverage: appended to clean_tables.sql.
, geo_zips AS (SELECT DISTINCT CASE WHEN try_cast(geolocation_zip_code_prefix AS DECIMAL(38,6)) = floor(try_cast(geolocation_zip_code_prefix AS DECIMAL(38,6)))
      THEN CAST(try_cast(geolocation_zip_code_prefix AS DECIMAL(38,6)) AS BIGINT) END AS z
    FROM geolocation
    WHERE geolocation_city IS NOT NULL AND geolocation_state IS NOT NULL),
parties AS (SELECT 'customer' AS party, customer_state AS state, customer_zip_code_prefix AS z FROM c_customers
  UNION ALL SELECT 'seller', seller_state, seller_zip_code_prefix FROM c_sellers),
a AS (SELECT party, state, count(*) AS n, count(*) FILTER (WHERE z IN (SELECT z FROM geo_zips WHERE z IS NOT NULL)) AS hit
  FROM parties GROUP BY 1, 2)
SELECT party, state, CAST(n AS BIGINT) AS total_rows, CAST(hit AS BIGINT) AS located_rows,
  CASE WHEN (n) > 0 THEN sign(CAST((hit) * 10000 AS HUGEINT)) * ((2 * abs(CAST((hit) * 10000 AS HUGEINT)) + (n)) // (2 * (n))) / 100.0 END AS located_percentage FROM a ORDER BY party, state NULLS LAST
