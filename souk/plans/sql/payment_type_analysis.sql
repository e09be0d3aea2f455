-- payment_type_analysis: appended to clean_tables.sql.
, a AS (SELECT payment_type, count(DISTINCT order_id) AS o, count(*) AS n, sum(payment_value) AS v,
    sum(payment_installments) AS inst, count(payment_installments) AS inst_n
  FROM f_payments GROUP BY 1),
b AS (SELECT payment_type, CAST(o AS BIGINT) AS total_orders, CAST(n AS BIGINT) AS total_payment_records,
  CAST(round(v, 2) AS DOUBLE) AS total_payment_value, CASE WHEN (n) > 0 THEN sign(CAST((v) * 100 AS HUGEINT)) * ((2 * abs(CAST((v) * 100 AS HUGEINT)) + (n)) // (2 * (n))) / 100.0 END AS average_payment_value,
  CASE WHEN (inst_n) > 0 THEN sign(CAST((inst) * 100 AS HUGEINT)) * ((2 * abs(CAST((inst) * 100 AS HUGEINT)) + (inst_n)) // (2 * (inst_n))) / 100.0 END AS average_installments FROM a)
SELECT * FROM b ORDER BY total_payment_value DESC NULLS LAST, payment_type NULLS LAST
