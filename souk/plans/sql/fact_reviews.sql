-- fact_reviews: appended to clean_tables.sql.
, final AS (SELECT * FROM f_reviews)
SELECT * FROM final
