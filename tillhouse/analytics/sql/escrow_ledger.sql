SELECT date_trunc('month', created_at)::DATE AS month, count(*) AS paid_orders, sum(price) AS billed,
       sum(escrows.amount)::BIGINT AS deposited, sum(price - trunc(price)) AS dropped_cents,
       sum(if(delivered, 0, escrows.amount))::BIGINT AS held,
       coalesce(sum(owner_share), 0)::BIGINT AS owner_paid,
       coalesce(sum(courier_share), 0)::BIGINT AS courier_paid,
       coalesce(sum(remainder), 0)::BIGINT AS stranded
FROM shop_orders JOIN escrows USING (order_id) LEFT JOIN ${settle_orders} USING (order_id)
WHERE paid
GROUP BY month
