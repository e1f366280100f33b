SELECT DISTINCT search_no, category_id, category_name AS name
FROM categories JOIN product_categories USING (category_id) JOIN products USING (product_id), ${standing_searches}
WHERE lower(product_name) LIKE name_pattern ESCAPE '\' AND lower(category_name) LIKE category_pattern ESCAPE '\'
