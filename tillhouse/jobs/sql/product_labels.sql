SELECT DISTINCT product_id, category_name FROM product_categories JOIN categories USING (category_id)
