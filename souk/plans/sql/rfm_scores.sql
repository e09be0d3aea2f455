-- rfm_scores: appended to clean_tables.sql.
, anchor AS (SELECT max(CAST(order_purchase_timestamp AS DATE)) + 1 AS a FROM f_orders),
rfm_base AS (SELECT customer_unique_id, max(CAST(order_purchase_timestamp AS DATE)) AS last_purchase_date,
    CAST(count(DISTINCT order_id) AS BIGINT) AS frequency, CAST(round(sum(total_revenue), 2) AS DOUBLE) AS monetary
  FROM f_orders WHERE order_status = 'delivered' GROUP BY 1),
rfm_b AS (SELECT customer_unique_id, last_purchase_date, CAST(date_diff('day', last_purchase_date, a) AS INTEGER) AS recency_days,
    frequency, monetary FROM rfm_base, anchor),
tiles AS (SELECT customer_unique_id, recency_days, frequency, monetary,
    NTILE(5) OVER (ORDER BY recency_days DESC, customer_unique_id ASC NULLS FIRST) AS r_tile,
    NTILE(5) OVER (ORDER BY frequency, monetary, customer_unique_id ASC NULLS FIRST) AS f_tile,
    NTILE(5) OVER (ORDER BY monetary, customer_unique_id ASC NULLS FIRST) AS m_tile FROM rfm_b),
scores AS (SELECT customer_unique_id, recency_days, frequency, monetary, CAST(6 - r_tile AS INTEGER) AS recency_score,
    CAST(f_tile AS INTEGER) AS frequency_score, CAST(m_tile AS INTEGER) AS monetary_score,
    CAST(6 - r_tile AS VARCHAR) || CAST(f_tile AS VARCHAR) || CAST(m_tile AS VARCHAR) AS rfm_score FROM tiles)
SELECT * FROM scores
