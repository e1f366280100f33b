SELECT row_number() OVER (ORDER BY completed DESC, name) AS rank, name, completed
FROM (
    SELECT category_name AS name, sum(if(status = 'COMPLETE', quantity, 0))::BIGINT AS completed
    FROM ${category_lines} LEFT JOIN shop_orders USING (order_id)
    GROUP BY category_name
)
