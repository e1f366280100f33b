WITH numbered AS (
    SELECT *, (SELECT coalesce(max(line_id), 0) FROM order_lines)
              + row_number() OVER (ORDER BY request_id, item_no) AS line_id
    FROM ${price_orders}
)
SELECT (SELECT coalesce(max(order_id), 0) FROM shop_orders) + row_number() OVER (ORDER BY request_id) AS order_id,
       request_id, email, ts AS created_at, 'CREATED' AS status, order_total AS price,
       address ->> '$' AS customer_address,
       list({line_id: line_id, product_id: product_id, quantity: quantity} ORDER BY item_no) AS lines
FROM numbered JOIN ${order_bodies} USING (request_id)
GROUP BY request_id, email, ts, order_total, address
