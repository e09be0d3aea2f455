-- clean_customers: appended to clean_tables.sql.
, final AS (SELECT * FROM c_customers)
SELECT * FROM final
