-- payment_reconciliation: appended to clean_tables.sql.
, i AS (SELECT order_id, sum(item_total_value) AS v, count(*) AS n FROM c_items GROUP BY order_id),
p AS (SELECT order_id, sum(payment_value) AS v, count(*) AS n FROM c_payments GROUP BY order_id),
b AS (SELECT coalesce(i.order_id, p.order_id) AS order_id, coalesce(i.v, 0) AS order_value, coalesce(p.v, 0) AS paid_value,
    coalesce(i.n, 0) AS item_rows, coalesce(p.n, 0) AS payment_rows
  FROM i FULL JOIN p ON i.order_id = p.order_id)
SELECT order_id, CAST(order_value AS DECIMAL(18,2)) AS order_value, CAST(paid_value AS DECIMAL(18,2)) AS paid_value,
  CAST(paid_value - order_value AS DECIMAL(18,2)) AS difference, item_rows, payment_rows
FROM b WHERE paid_value <> order_value
