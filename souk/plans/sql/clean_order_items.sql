-- clean_order_items: appended to clean_tables.sql.
, final AS (SELECT * FROM c_items)
SELECT * FROM final
