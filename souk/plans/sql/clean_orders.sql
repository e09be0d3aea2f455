-- clean_orders: appended to clean_tables.sql.
, final AS (SELECT * FROM c_orders)
SELECT * FROM final
