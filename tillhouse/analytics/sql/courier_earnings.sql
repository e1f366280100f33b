SELECT *, rank() OVER (ORDER BY earned DESC) AS rank
FROM (
    SELECT regexp_replace(lower(courier_address), '^0x', '') AS wallet,
           count(*) FILTER (delivered) AS deliveries, sum(if(delivered, amount // 5, 0))::BIGINT AS earned,
           count(*) FILTER (NOT delivered) AS under_way, sum(if(delivered, 0, amount // 5))::BIGINT AS expected
    FROM escrows
    WHERE (picked OR delivered) AND courier_address IS NOT NULL
    GROUP BY wallet
)
