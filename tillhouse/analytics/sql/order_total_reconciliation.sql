SELECT order_id, count(line_id) AS line_count, count(line_id) - count(products.price) AS unpriced_lines,
       shop_orders.price AS stored_price, coalesce(sum(products.price::DECIMAL(38, 2) * quantity), 0) AS line_total,
       stored_price - line_total AS difference
FROM shop_orders LEFT JOIN order_lines USING (order_id) LEFT JOIN products USING (product_id)
GROUP BY order_id, shop_orders.price
HAVING line_count = 0 OR unpriced_lines > 0 OR abs(difference) > 0.10
