SELECT order_id, party, seq,
       regexp_replace(lower(if(party = 'owner', owner_address, final.courier_address)), '^0x', '') AS wallet,
       (final.amount::HUGEINT * tenths // 10)::BIGINT AS payout
FROM (SELECT order_id, seq FROM ${event_outcomes} WHERE accepted AND event_type = 'deliver')
JOIN ${fulfil_orders} AS final USING (order_id) JOIN escrows USING (order_id),
(VALUES ('owner', 8), ('courier', 2)) AS parties(party, tenths)
