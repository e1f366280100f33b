WITH steps AS MATERIALIZED (FROM ${event_outcomes} WHERE accepted), trips AS (
    SELECT regexp_replace(lower(pick_up.courier_address), '^0x', '') AS wallet,
           (epoch_us(deliver.ts) - epoch_us(pick_up.ts)) / 1e6 AS duration
    FROM (FROM steps WHERE event_type = 'pick_up') AS pick_up
    LEFT JOIN (FROM steps WHERE event_type = 'deliver') AS deliver USING (order_id)
)
SELECT wallet, count(*) AS pickups, count(duration) AS deliveries,
       list(duration ORDER BY duration)[(deliveries + 1) // 2] AS median_seconds,
       list(duration ORDER BY duration)[(9 * deliveries + 9) // 10] AS p90_seconds
FROM trips GROUP BY wallet
