WITH dated AS (SELECT order_id, status, date_trunc('month', created_at) AS order_month FROM shop_orders),
months AS (
    SELECT unnest(generate_series(min(order_month), max(order_month), INTERVAL 1 MONTH))::DATE AS month FROM dated
), ranked AS (
    SELECT category_name, month, sum(if(status = 'COMPLETE' AND order_month = month, quantity, 0))::BIGINT AS completed,
           (row_number() OVER (PARTITION BY month ORDER BY completed DESC, category_name))::INT AS rank
    FROM ${category_lines} LEFT JOIN dated USING (order_id), months
    GROUP BY category_name, month
)
SELECT *, lag(rank) OVER (PARTITION BY category_name ORDER BY month) - rank AS movement FROM ranked
