-- dim_sellers: appended to clean_tables.sql.
, final AS (SELECT DISTINCT * FROM c_sellers)
SELECT * FROM final
