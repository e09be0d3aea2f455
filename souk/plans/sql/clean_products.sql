-- clean_products: appended to clean_tables.sql.
, final AS (SELECT * FROM c_products)
SELECT * FROM final
