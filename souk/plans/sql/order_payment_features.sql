-- order_payment_features: appended to clean_tables.sql.
, final AS (SELECT order_id, CAST(sum(payment_value) AS DOUBLE) AS total_payment_value,
    CAST(sum(payment_installments) AS DOUBLE) / count(payment_installments) AS avg_payment_installments,
    CAST(max(is_installment_payment) AS INTEGER) AS used_installment_payment
  FROM f_payments GROUP BY order_id)
SELECT * FROM final
