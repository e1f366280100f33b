SELECT product_id, product_name AS name, price,
       coalesce(list(category_name ORDER BY category_name) FILTER (category_name IS NOT NULL), []) AS categories
FROM products LEFT JOIN ${product_labels} USING (product_id)
GROUP BY product_id, product_name, price
