WITH baskets AS (
    SELECT order_id, list([product_id, units] ORDER BY product_id) AS basket
    FROM (SELECT order_id, product_id, sum(quantity) AS units FROM order_lines GROUP BY ALL)
    GROUP BY order_id
), followed AS (
    SELECT order_id, lower(email) AS email, lag(order_id) OVER in_turn AS previous_order_id,
           epoch_us(created_at) - epoch_us(lag(created_at) OVER in_turn) AS gap
    FROM shop_orders JOIN baskets USING (order_id)
    WINDOW in_turn AS (PARTITION BY lower(email), basket ORDER BY created_at, order_id)
)
SELECT order_id, email, previous_order_id, gap // 1000000 AS gap_seconds FROM followed WHERE gap <= 600000000
