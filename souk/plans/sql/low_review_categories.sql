-- low_review_categories: appended to clean_tables.sql.
, j AS (SELECT i.order_id, i.product_category_name_english, i.price, r.review_id,
    r.review_score, r.is_low_review
  FROM (SELECT * FROM f_order_items WHERE order_status = 'delivered') i LEFT JOIN f_reviews r ON i.order_id = r.order_id),
a AS (SELECT product_category_name_english, count(DISTINCT order_id) AS o, sum(review_score) AS s,
    count(review_score) AS sn, sum(is_low_review) AS low, count(review_id) AS nr, sum(price) AS rev
  FROM j GROUP BY 1 HAVING count(DISTINCT order_id) >= 100),
b AS (SELECT product_category_name_english, CAST(o AS BIGINT) AS reviewed_orders, CASE WHEN (sn) > 0 THEN sign(CAST((s) * 100 AS HUGEINT)) * ((2 * abs(CAST((s) * 100 AS HUGEINT)) + (sn)) // (2 * (sn))) / 100.0 END AS average_review_score,
  CASE WHEN (nr) > 0 THEN sign(CAST((low) * 10000 AS HUGEINT)) * ((2 * abs(CAST((low) * 10000 AS HUGEINT)) + (nr)) // (2 * (nr))) / 100.0 END AS low_review_percentage, CAST(round(rev, 2) AS DOUBLE) AS total_revenue FROM a)
SELECT * FROM b ORDER BY low_review_percentage DESC NULLS FIRST, product_category_name_english NULLS LAST LIMIT 20
