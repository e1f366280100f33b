-- Each order line once per link of its product; a category without any keeps one row of nulls.
SELECT category_name, order_id, quantity
FROM categories
LEFT JOIN (product_categories JOIN products USING (product_id) JOIN order_lines USING (product_id))
    USING (category_id)
