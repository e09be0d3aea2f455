-- revenue_run_rate: appended to clean_tables.sql.
, m AS (SELECT purchase_year_month, sum(price) AS rev FROM f_order_items
  WHERE order_status = 'delivered' GROUP BY 1),
bounds AS (SELECT min(purchase_year_month) AS lo, max(purchase_year_month) AS hi FROM m),
cal AS (SELECT strftime(d, '%Y-%m') AS purchase_year_month, row_number() OVER (ORDER BY d) AS idx
  FROM bounds, range(CAST(lo || '-01' AS DATE), CAST(hi || '-01' AS DATE) + INTERVAL 1 MONTH, INTERVAL 1 MONTH) t(d)),
filled AS (SELECT c.purchase_year_month, c.idx, coalesce(m.rev, 0) AS rev FROM cal c LEFT JOIN m USING (purchase_year_month)),
w AS (SELECT purchase_year_month, rev, sum(rev) OVER (ORDER BY idx ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS s3,
    least(idx, 3) AS k FROM filled)
SELECT purchase_year_month, CAST(round(rev, 2) AS DOUBLE) AS total_revenue, CASE WHEN (k) > 0 THEN sign(CAST((s3) * 100 AS HUGEINT)) * ((2 * abs(CAST((s3) * 100 AS HUGEINT)) + (k)) // (2 * (k))) / 100.0 END AS trailing_3_month_revenue,
  CASE WHEN (k) > 0 THEN sign(CAST((s3 * 12) * 100 AS HUGEINT)) * ((2 * abs(CAST((s3 * 12) * 100 AS HUGEINT)) + (k)) // (2 * (k))) / 100.0 END AS annualised_run_rate
FROM w ORDER BY purchase_year_month
