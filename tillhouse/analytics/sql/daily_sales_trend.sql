WITH days AS (
    SELECT unnest(generate_series(min(created_at)::DATE, max(created_at)::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM shop_orders
), daily AS (
    SELECT day, count(order_id) AS order_count, coalesce(sum(price), 0) AS total_price,
           coalesce(sum(units), 0)::BIGINT AS units
    FROM days LEFT JOIN ${aged_orders} ON created_at::DATE = day
    GROUP BY day
)
SELECT *, avg(total_price) OVER (ORDER BY day ROWS 6 PRECEDING) AS average_7d,
       total_price - lag(total_price, 7) OVER (ORDER BY day) AS change_7d,
       sum(total_price) OVER (ORDER BY day) AS running_total
FROM daily
