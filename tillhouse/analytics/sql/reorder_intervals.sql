WITH spaced AS (
    SELECT *, (day - lag(day) OVER (PARTITION BY product_id, customer ORDER BY day))::INT AS gap
    FROM (
        SELECT DISTINCT product_id, lower(email) AS customer, created_at::DATE AS day
        FROM order_lines JOIN shop_orders USING (order_id)
    )
)
SELECT product_id, count(DISTINCT customer) AS buyers, count(DISTINCT customer) FILTER (gap > 0) AS repeat_buyers,
       count(gap) AS gaps, list(gap ORDER BY gap)[(gaps + 1) // 2] AS median_gap_days
FROM spaced GROUP BY product_id
