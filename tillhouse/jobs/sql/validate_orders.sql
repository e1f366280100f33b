SELECT request_id, message IS NULL AS accepted, message
FROM (
    SELECT request_id, CASE
        WHEN len(items) = 0 THEN 'Field requests is missing.'
        WHEN fault IS NOT NULL THEN fault
        WHEN address IS NULL OR address::VARCHAR IN ('null', 'false', '""', '[]', '{}')
            OR try_cast(address::VARCHAR AS DOUBLE) = 0 THEN 'Field address is missing.'
        WHEN NOT regexp_full_match(address::VARCHAR, '"(0[xX])?[0-9a-fA-F]{40}"') THEN 'Invalid address.'
    END AS message
    FROM ${order_bodies}
    LEFT JOIN (SELECT request_id, arg_min(fault, item_no) AS fault FROM ${order_items} GROUP BY request_id)
        USING (request_id)
)
