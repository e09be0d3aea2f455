-- dim_customers: appended to clean_tables.sql.
, final AS (SELECT DISTINCT * FROM c_customers)
SELECT * FROM final
