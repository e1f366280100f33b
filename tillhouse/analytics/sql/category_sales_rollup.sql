WITH sales AS (
    SELECT product_id, order_id, date_trunc('month', created_at)::DATE AS month, quantity,
           products.price::DECIMAL(38, 2) * quantity AS amount
    FROM order_lines JOIN shop_orders USING (order_id) JOIN products USING (product_id)
    WHERE status = 'COMPLETE'
), filed AS (FROM sales JOIN ${product_labels} USING (product_id))
SELECT level, category_name, month, sum(quantity)::BIGINT AS units, sum(amount) AS revenue,
       count(DISTINCT order_id) AS order_count
FROM (
    SELECT 'category_month' AS level, category_name, month, order_id, quantity, amount FROM filed
    UNION ALL SELECT 'category', category_name, NULL, order_id, quantity, amount FROM filed
    UNION ALL SELECT 'month', NULL, month, order_id, quantity, amount FROM sales
    UNION ALL SELECT 'total', NULL, NULL, order_id, quantity, amount FROM sales
)
GROUP BY level, category_name, month
