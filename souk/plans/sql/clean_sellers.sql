-- clean_sellers: appended to clean_tables.sql.
, final AS (SELECT * FROM c_sellers)
SELECT * FROM final
