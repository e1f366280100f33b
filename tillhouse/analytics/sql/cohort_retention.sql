WITH dated AS (
    SELECT lower(email) AS customer, price, date_trunc('month', created_at)::DATE AS month,
           min(month) OVER (PARTITION BY customer) AS cohort_month
    FROM shop_orders
), calendar AS (
    SELECT cohort_month, count(DISTINCT customer) AS cohort_size,
           unnest(generate_series(0,
           date_diff('month', cohort_month, (SELECT max(month) FROM dated))))::INT AS month_offset
    FROM dated GROUP BY cohort_month
)
SELECT cohort_month, month_offset, cohort_size, count(DISTINCT customer) AS active_customers,
       coalesce(sum(price), 0) AS total_price, active_customers / cohort_size AS retention
FROM calendar
LEFT JOIN (SELECT *, date_diff('month', cohort_month, month) AS month_offset FROM dated)
    USING (cohort_month, month_offset)
GROUP BY cohort_month, month_offset, cohort_size
