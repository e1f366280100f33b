WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (SELECT DISTINCT order_id, product_id FROM order_lines)
)
SELECT one.product_id,
       (row_number() OVER (PARTITION BY one.product_id ORDER BY count(*) DESC, other.product_id))::INT AS rank,
       other.product_id AS other_product_id, count(*) AS together, together / one.baskets AS confidence,
       confidence / (other.baskets / (SELECT count(DISTINCT order_id) FROM order_lines)) AS lift
FROM members AS one JOIN members AS other ON one.order_id = other.order_id AND one.product_id <> other.product_id
GROUP BY one.product_id, other.product_id, one.baskets, other.baskets
HAVING together >= 2
QUALIFY rank <= 10
