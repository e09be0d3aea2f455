-- fact_order_items: appended to clean_tables.sql.
, final AS (SELECT * FROM f_order_items)
SELECT * FROM final
