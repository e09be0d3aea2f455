-- seller_cohort_growth: appended to clean_tables.sql.
, pm AS (SELECT seller_id, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS m, sum(price) AS rev
  FROM f_order_items WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL GROUP BY 1, 2),
fst AS (SELECT seller_id, min(m) AS cohort FROM pm GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS n FROM fst GROUP BY 1),
cnt AS (SELECT f.cohort, CAST(date_diff('month', f.cohort, p.m) AS INTEGER) AS k, count(*) AS c, sum(p.rev) AS rev
  FROM pm p JOIN fst f ON p.seller_id IS NOT DISTINCT FROM f.seller_id GROUP BY 1, 2)
SELECT strftime(cnt.cohort, '%Y-%m') AS cohort_month, k AS months_since_first, CAST(n AS BIGINT) AS cohort_size,
  CAST(c AS BIGINT) AS active_sellers,
  CASE WHEN n > 0 THEN ((2 * CAST(c AS HUGEINT) * 10000 + n) // (2 * n)) / 100.0 END AS active_percentage,
  CAST(round(rev, 2) AS DOUBLE) AS cohort_revenue
FROM cnt JOIN sizes ON cnt.cohort = sizes.cohort ORDER BY cohort_month, months_since_first
