SELECT product_id, product_name, max(created_at) AS last_ordered_at, min(age) AS idle_days,
       count(DISTINCT order_id) AS order_count
FROM products LEFT JOIN (order_lines JOIN ${aged_orders} USING (order_id)) USING (product_id)
GROUP BY product_id, product_name
HAVING idle_days IS NULL OR idle_days >= 90
