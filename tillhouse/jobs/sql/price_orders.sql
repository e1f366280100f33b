SELECT *, sum(line_amount) OVER (PARTITION BY request_id) AS order_total, trunc(order_total) AS amount_due
FROM (
    SELECT request_id, item_no, product_id, quantity::INT AS quantity, unit_price,
           unit_price::DECIMAL(38, 2) * quantity AS line_amount
    FROM ${order_items} SEMI JOIN (FROM ${validate_orders} WHERE accepted) USING (request_id)
)
