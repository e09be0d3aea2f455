-- clean_reviews: appended to clean_tables.sql.
, final AS (SELECT * FROM c_reviews)
SELECT * FROM final
