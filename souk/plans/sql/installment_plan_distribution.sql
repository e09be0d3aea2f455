-- installment_plan_distribution: appended to clean_tables.sql.
, a AS (SELECT payment_installments, count(*) AS n, count(DISTINCT order_id) AS o, sum(payment_value) AS v
  FROM f_payments GROUP BY 1),
t AS (SELECT count(*) AS all_n FROM f_payments)
SELECT payment_installments, CAST(n AS BIGINT) AS total_payment_records, CAST(o AS BIGINT) AS total_orders,
  CAST(round(v, 2) AS DOUBLE) AS total_payment_value,
  CASE WHEN (n) > 0 THEN sign(CAST((v) * 100 AS HUGEINT)) * ((2 * abs(CAST((v) * 100 AS HUGEINT)) + (n)) // (2 * (n))) / 100.0 END AS average_payment_value,
  CASE WHEN all_n > 0 THEN ((2 * CAST(n AS HUGEINT) * 10000 + all_n) // (2 * all_n)) / 100.0 END AS record_share_percentage
FROM a, t ORDER BY payment_installments NULLS LAST
