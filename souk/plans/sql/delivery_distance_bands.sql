-- delivery_distance_bands: appended to clean_tables.sql.
, g AS (SELECT
    CASE WHEN try_cast(geolocation_zip_code_prefix AS DECIMAL(38,6)) = floor(try_cast(geolocation_zip_code_prefix AS DECIMAL(38,6)))
         THEN CAST(try_cast(geolocation_zip_code_prefix AS DECIMAL(38,6)) AS BIGINT) END AS geolocation_zip_code_prefix,
    regexp_replace(strip_accents(regexp_replace(lower(regexp_replace(geolocation_city, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')), '[\x{a0}\x{2000}-\x{200a}\x{202f}\x{205f}\x{3000}]', ' ', 'g')), '[^\x{00}-\x{7f}]', '', 'g') AS geolocation_city,
    upper(regexp_replace(geolocation_state, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')) AS geolocation_state,
    geolocation_lat, geolocation_lng
  FROM (SELECT DISTINCT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city, geolocation_state FROM geolocation)),
c_geo AS (SELECT geolocation_zip_code_prefix, geolocation_city, geolocation_state, avg(geolocation_lat) AS geolocation_lat,
  avg(geolocation_lng) AS geolocation_lng
FROM g WHERE geolocation_zip_code_prefix IS NOT NULL AND geolocation_city IS NOT NULL AND geolocation_state IS NOT NULL
GROUP BY 1, 2, 3),
pts AS (SELECT geolocation_zip_code_prefix AS z, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng FROM c_geo GROUP BY 1),
cust AS (SELECT o.order_id, avg(p.lat) AS clat, avg(p.lng) AS clng
  FROM (SELECT DISTINCT order_id, customer_id FROM c_orders) o
  JOIN c_customers c ON o.customer_id = c.customer_id JOIN pts p ON c.customer_zip_code_prefix = p.z GROUP BY 1),
sz AS (SELECT DISTINCT i.order_id, s.seller_zip_code_prefix AS z FROM c_items i JOIN c_sellers s ON i.seller_id = s.seller_id),
pair AS (SELECT sz.order_id,
    2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((radians(p.lat) - radians(cu.clat)) / 2), 2)
      + cos(radians(cu.clat)) * cos(radians(p.lat)) * pow(sin((radians(p.lng) - radians(cu.clng)) / 2), 2)))) AS km
  FROM sz LEFT JOIN pts p ON sz.z = p.z LEFT JOIN cust cu ON sz.order_id = cu.order_id),
per_order AS (SELECT order_id, CASE WHEN max(CASE WHEN km IS NULL THEN 1 ELSE 0 END) = 0 THEN max(km) END AS km FROM pair GROUP BY 1),
banded AS (SELECT f.*, CASE WHEN po.km IS NULL THEN 'Unknown' WHEN po.km < 50 THEN '0-50 km' WHEN po.km < 200 THEN '50-200 km'
    WHEN po.km < 500 THEN '200-500 km' WHEN po.km < 1000 THEN '500-1000 km' ELSE '1000+ km' END AS distance_band
  FROM f_orders f LEFT JOIN per_order po ON f.order_id = po.order_id WHERE f.order_status = 'delivered'),
a AS (SELECT distance_band, count(DISTINCT order_id) AS o, sum(delivery_time_days) AS t, count(delivery_time_days) AS tn,
    sum(is_late_delivery) AS late, count(*) AS n, avg(review_score) AS sc FROM banded GROUP BY 1)
SELECT distance_band, CAST(o AS BIGINT) AS total_orders, CASE WHEN (tn) > 0 THEN sign(CAST((t) * 100 AS HUGEINT)) * ((2 * abs(CAST((t) * 100 AS HUGEINT)) + (tn)) // (2 * (tn))) / 100.0 END AS average_delivery_time_days,
  CASE WHEN (n) > 0 THEN sign(CAST((late) * 10000 AS HUGEINT)) * ((2 * abs(CAST((late) * 10000 AS HUGEINT)) + (n)) // (2 * (n))) / 100.0 END AS late_delivery_percentage, round(sc, 2) AS average_review_score
FROM a ORDER BY CASE distance_band WHEN '0-50 km' THEN 0 WHEN '50-200 km' THEN 1 WHEN '200-500 km' THEN 2
  WHEN '500-1000 km' THEN 3 WHEN '1000+ km' THEN 4 ELSE 5 END
