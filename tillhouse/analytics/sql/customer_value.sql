SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER ())::INT AS spending_score
FROM (
    SELECT email, min(age) AS recency_days, count(*) AS order_count, sum(if(status = 'COMPLETE', price, 0)) AS spent
    FROM ${aged_orders} GROUP BY email
)
