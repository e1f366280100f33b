SELECT CASE WHEN status = 'PENDING' THEN 'in_delivery' WHEN paid THEN 'awaiting_pickup'
            ELSE 'awaiting_payment' END AS stage,
       CASE WHEN age > 90 THEN '91+' WHEN age > 30 THEN '31-90' WHEN age > 7 THEN '8-30' WHEN age > 1 THEN '2-7'
            ELSE '0-1' END AS age_band,
       count(*) AS order_count, sum(price) AS total_price, sum(units)::BIGINT AS units, min(created_at) AS oldest_at
FROM ${aged_orders} LEFT JOIN escrows USING (order_id)
WHERE status <> 'COMPLETE'
GROUP BY stage, age_band
