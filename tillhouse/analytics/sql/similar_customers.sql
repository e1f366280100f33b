WITH owned AS (
    SELECT *, count(*) OVER (PARTITION BY email) AS size
    FROM (SELECT DISTINCT lower(email) AS email, product_id FROM shop_orders JOIN order_lines USING (order_id))
    QUALIFY size >= 5
)
SELECT one.email, other.email AS other_email, count(*) AS shared_products,
       count(*) / (one.size + other.size - count(*)) AS similarity
FROM owned AS one JOIN owned AS other ON one.product_id = other.product_id AND one.email < other.email
GROUP BY one.email, other.email, one.size, other.size
HAVING similarity >= 0.5
