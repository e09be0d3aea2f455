-- business_insights: appended to clean_tables.sql.
, bi_month AS (SELECT purchase_year_month AS k, CAST(round(sum(price), 2) AS DOUBLE) AS v FROM f_order_items
  WHERE order_status = 'delivered' GROUP BY 1),
bi_cat AS (SELECT product_category_name_english AS k, CAST(round(sum(price), 2) AS DOUBLE) AS v FROM f_order_items
  WHERE order_status = 'delivered' GROUP BY 1),
bi_state AS (SELECT customer_state AS k, CAST(round(sum(total_revenue), 2) AS DOUBLE) AS v FROM f_orders
  WHERE order_status = 'delivered' GROUP BY 1),
bi_late AS (SELECT customer_state AS k, CASE WHEN (count(DISTINCT order_id)) > 0 THEN sign(CAST((sum(is_late_delivery)) * 10000 AS HUGEINT)) * ((2 * abs(CAST((sum(is_late_delivery)) * 10000 AS HUGEINT)) + (count(DISTINCT order_id))) // (2 * (count(DISTINCT order_id)))) / 100.0 END AS v FROM f_orders
  WHERE is_delivered GROUP BY 1),
bi_delay AS (SELECT CASE WHEN delivery_delay_days IS NULL THEN 'Unknown'
      WHEN delivery_delay_days <= 0 THEN 'On time / Early' WHEN delivery_delay_days <= 3 THEN '1-3 days late'
      WHEN delivery_delay_days <= 7 THEN '4-7 days late' WHEN delivery_delay_days <= 15 THEN '8-15 days late'
      ELSE 'More than 15 days late' END AS k,
    CASE WHEN (count(review_score)) > 0 THEN sign(CAST((sum(review_score)) * 100 AS HUGEINT)) * ((2 * abs(CAST((sum(review_score)) * 100 AS HUGEINT)) + (count(review_score))) // (2 * (count(review_score)))) / 100.0 END AS v FROM f_reviews GROUP BY 1),
bi_join AS (SELECT i.order_id, i.product_category_name_english, r.review_id, r.is_low_review
  FROM (SELECT * FROM f_order_items WHERE order_status = 'delivered') i LEFT JOIN f_reviews r ON i.order_id = r.order_id),
bi_low AS (SELECT product_category_name_english AS k, CASE WHEN (count(review_id)) > 0 THEN sign(CAST((sum(is_low_review)) * 10000 AS HUGEINT)) * ((2 * abs(CAST((sum(is_low_review)) * 10000 AS HUGEINT)) + (count(review_id))) // (2 * (count(review_id)))) / 100.0 END AS v FROM bi_join
  GROUP BY 1 HAVING count(DISTINCT order_id) >= 100)
SELECT * FROM (SELECT 'best_revenue_month' AS insight, k AS subject, v AS value FROM bi_month WHERE v IS NOT NULL ORDER BY v DESC, k NULLS LAST LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'worst_revenue_month', k, v FROM bi_month WHERE v IS NOT NULL ORDER BY v ASC, k NULLS LAST LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'top_category', k, v FROM bi_cat WHERE v IS NOT NULL ORDER BY v DESC, k NULLS LAST LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'top_state', k, v FROM bi_state WHERE v IS NOT NULL ORDER BY v DESC, k NULLS LAST LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'highest_late_state', k, v FROM bi_late WHERE v IS NOT NULL ORDER BY v DESC, k NULLS LAST LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'best_delay_bucket', k, v FROM bi_delay WHERE v IS NOT NULL ORDER BY v DESC, k NULLS LAST LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'worst_delay_bucket', k, v FROM bi_delay WHERE v IS NOT NULL ORDER BY v ASC, k NULLS LAST LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'worst_review_category', k, v FROM bi_low ORDER BY v DESC NULLS FIRST, k NULLS LAST LIMIT 1)
