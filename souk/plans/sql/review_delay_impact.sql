-- review_delay_impact: appended to clean_tables.sql.
, a AS (SELECT CASE WHEN delivery_delay_days IS NULL THEN 'Unknown'
      WHEN delivery_delay_days <= 0 THEN 'On time / Early' WHEN delivery_delay_days <= 3 THEN '1-3 days late'
      WHEN delivery_delay_days <= 7 THEN '4-7 days late' WHEN delivery_delay_days <= 15 THEN '8-15 days late'
      ELSE 'More than 15 days late' END AS delay_bucket,
    count(*) AS n, sum(review_score) AS s, count(review_score) AS sn, sum(is_low_review) AS low, sum(is_high_review) AS high
  FROM f_reviews GROUP BY 1),
b AS (SELECT delay_bucket, CAST(n AS BIGINT) AS total_reviews, CASE WHEN (sn) > 0 THEN sign(CAST((s) * 100 AS HUGEINT)) * ((2 * abs(CAST((s) * 100 AS HUGEINT)) + (sn)) // (2 * (sn))) / 100.0 END AS average_review_score,
  CASE WHEN (n) > 0 THEN sign(CAST((low) * 10000 AS HUGEINT)) * ((2 * abs(CAST((low) * 10000 AS HUGEINT)) + (n)) // (2 * (n))) / 100.0 END AS low_review_percentage, CASE WHEN (n) > 0 THEN sign(CAST((high) * 10000 AS HUGEINT)) * ((2 * abs(CAST((high) * 10000 AS HUGEINT)) + (n)) // (2 * (n))) / 100.0 END AS high_review_percentage FROM a)
SELECT * FROM b ORDER BY average_review_score DESC NULLS LAST, delay_bucket
