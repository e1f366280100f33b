SELECT order_id, owner_address, courier_address, amount,
       (amount::HUGEINT * 8 // 10)::BIGINT AS owner_share, (amount::HUGEINT * 2 // 10)::BIGINT AS courier_share,
       amount - owner_share - courier_share AS remainder
FROM escrows WHERE delivered
