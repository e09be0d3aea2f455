-- order_basket_features: appended to clean_tables.sql.
, final AS (SELECT order_id, max(product_category_name_english) AS main_product_category,
    CAST(count(DISTINCT product_id) AS BIGINT) AS distinct_products, CAST(count(*) AS BIGINT) AS total_items,
    CAST(sum(price) AS DOUBLE) / count(price) AS avg_item_price,
    CAST(sum(freight_value) AS DOUBLE) / count(freight_value) AS avg_freight_value,
    CAST(sum(price) AS DOUBLE) AS item_revenue, CAST(sum(freight_value) AS DOUBLE) AS freight_revenue
  FROM f_order_items GROUP BY order_id)
SELECT * FROM final
