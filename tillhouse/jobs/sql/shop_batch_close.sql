-- Each stage's result takes the name of the table it enlarges, and so feeds the statements after it.
WITH imported AS MATERIALIZED ${catalog_import},
products AS (FROM main.products UNION ALL SELECT product_id, name, price FROM imported),
placed AS MATERIALIZED ${place_orders},
shop_orders AS (FROM main.shop_orders UNION ALL SELECT order_id, price, status, created_at, email, NULL FROM placed),
escrows AS (
    FROM main.escrows ANTI JOIN placed USING (order_id)
    UNION ALL SELECT order_id, customer_address, NULL, NULL, false, false, false, 0 FROM placed
),
all_lines AS (FROM order_lines UNION ALL BY NAME SELECT order_id, unnest(lines, recursive := true) FROM placed)
SELECT product_id, product_name AS name, product_id IN (SELECT product_id FROM imported) AS is_new,
       sum(if(status = 'COMPLETE', quantity, 0))::BIGINT AS sold,
       sum(if(status <> 'COMPLETE', quantity, 0))::BIGINT AS waiting
FROM products LEFT JOIN (all_lines JOIN ${fulfil_orders} USING (order_id)) USING (product_id)
GROUP BY product_id, product_name
