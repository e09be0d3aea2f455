-- review_response_time: appended to clean_tables.sql.
, r AS (SELECT review_score, has_review_comment,
    CAST(epoch(review_answer_timestamp) - epoch(review_creation_date) AS BIGINT) AS span FROM f_reviews),
a AS (SELECT review_score, count(*) AS n, coalesce(sum(has_review_comment), 0) AS commented, count(span) AS timed,
    sum(span) AS secs, count(CASE WHEN span <= 86400 THEN 1 END) AS within_day FROM r GROUP BY 1)
SELECT review_score, CAST(n AS BIGINT) AS total_reviews, CAST(commented AS BIGINT) AS reviews_with_comment,
  CAST(timed AS BIGINT) AS answered_reviews,
  CASE WHEN timed > 0 THEN sign(CAST(secs AS HUGEINT))
    * ((2 * abs(CAST(secs AS HUGEINT) * 100) + timed * 3600) // (2 * timed * 3600)) / 100.0 END AS average_response_hours,
  CASE WHEN timed > 0 THEN ((2 * CAST(within_day AS HUGEINT) * 10000 + timed) // (2 * timed)) / 100.0 END
    AS answered_within_day_percentage
FROM a ORDER BY review_score NULLS LAST
