-- fact_payments: appended to clean_tables.sql.
, final AS (SELECT * FROM f_payments)
SELECT * FROM final
