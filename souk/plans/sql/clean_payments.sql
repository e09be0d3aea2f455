-- clean_payments: appended to clean_tables.sql.
, final AS (SELECT * FROM c_payments)
SELECT * FROM final
