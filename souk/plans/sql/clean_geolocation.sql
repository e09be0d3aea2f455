-- clean_geolocation: appended to clean_tables.sql.
, g AS (SELECT
    CASE WHEN try_cast(geolocation_zip_code_prefix AS DECIMAL(38,6)) = floor(try_cast(geolocation_zip_code_prefix AS DECIMAL(38,6)))
         THEN CAST(try_cast(geolocation_zip_code_prefix AS DECIMAL(38,6)) AS BIGINT) END AS geolocation_zip_code_prefix,
    regexp_replace(strip_accents(regexp_replace(lower(regexp_replace(geolocation_city, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')), '[\x{a0}\x{2000}-\x{200a}\x{202f}\x{205f}\x{3000}]', ' ', 'g')), '[^\x{00}-\x{7f}]', '', 'g') AS geolocation_city,
    upper(regexp_replace(geolocation_state, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')) AS geolocation_state,
    geolocation_lat, geolocation_lng
  FROM (SELECT DISTINCT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city, geolocation_state FROM geolocation))
SELECT geolocation_zip_code_prefix, geolocation_city, geolocation_state, avg(geolocation_lat) AS geolocation_lat,
  avg(geolocation_lng) AS geolocation_lng
FROM g WHERE geolocation_zip_code_prefix IS NOT NULL AND geolocation_city IS NOT NULL AND geolocation_state IS NOT NULL
GROUP BY 1, 2, 3
