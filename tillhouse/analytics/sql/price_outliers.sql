WITH members AS (FROM ${product_labels} JOIN products USING (product_id)), medians AS (
    SELECT category_name, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price
    FROM members GROUP BY category_name HAVING count(*) >= 5
)
SELECT category_name, product_id, price, median_price,
       CASE WHEN price > 10 * median_price::DECIMAL(38, 2) THEN 'high'
            WHEN 10 * price::DECIMAL(38, 2) < median_price THEN 'low' END AS direction
FROM members JOIN medians USING (category_name)
WHERE direction IS NOT NULL
