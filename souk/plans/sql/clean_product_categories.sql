-- clean_product_categories: appended to clean_tables.sql.
, final AS (SELECT * FROM c_categories)
SELECT * FROM final
