SELECT category_name,
       (row_number() OVER (PARTITION BY category_name ORDER BY sold DESC, product_name, product_id))::INT AS rank,
       product_id, product_name, sold, sold / sum(sold) OVER (PARTITION BY category_name) AS share
FROM ${products_sold} JOIN ${product_labels} USING (product_id)
WHERE sold > 0
QUALIFY rank <= 10
