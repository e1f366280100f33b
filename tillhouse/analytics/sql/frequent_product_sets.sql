WITH RECURSIVE members AS MATERIALIZED (SELECT DISTINCT order_id, product_id FROM order_lines),
held(order_id, product_ids) AS (
    SELECT order_id, [product_id] FROM members
    UNION ALL
    SELECT held.order_id, product_ids || [product_id] AS grown
    FROM held JOIN members ON members.order_id = held.order_id AND product_id > product_ids[-1]
    WHERE len(product_ids) < 4
    QUALIFY count(*) OVER (PARTITION BY grown) >= 20
)
SELECT product_ids, len(product_ids)::INT AS set_size, count(*) AS baskets,
       baskets / (SELECT count(DISTINCT order_id) FROM order_lines) AS support
FROM held WHERE len(product_ids) > 1 GROUP BY product_ids
