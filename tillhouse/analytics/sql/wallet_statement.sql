WITH flows(address, deposit, locked, as_owner, as_courier) AS (
    SELECT customer_address, if(paid, amount, 0), if(paid AND NOT delivered, amount, 0), 0, 0 FROM escrows
    UNION ALL SELECT owner_address, 0, 0, if(delivered, amount::HUGEINT * 8 // 10, 0), 0 FROM escrows
    UNION ALL SELECT courier_address, 0, 0, 0, if(delivered, amount::HUGEINT * 2 // 10, 0) FROM escrows
)
SELECT regexp_replace(lower(address), '^0x', '') AS wallet, sum(deposit)::BIGINT AS deposited,
       sum(locked)::BIGINT AS held, sum(as_owner)::BIGINT AS received_as_owner,
       sum(as_courier)::BIGINT AS received_as_courier, sum(as_owner + as_courier - deposit)::BIGINT AS net
FROM flows
WHERE address IS NOT NULL
GROUP BY wallet
