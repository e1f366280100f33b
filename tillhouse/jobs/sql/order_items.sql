WITH members AS (
    SELECT request_id, item_no, unnest(['id', 'quantity']) AS member,
           unnest([item -> '$.id', item -> '$.quantity']) AS raw
    FROM (SELECT request_id, generate_subscripts(items, 1) - 1 AS item_no, unnest(items) AS item FROM ${order_bodies})
), read AS (
    SELECT *, json_type(raw) AS kind, raw ->> '$' AS text,
           raw IS NULL OR raw::VARCHAR IN ('null', 'false', '""', '[]', '{}')
               OR kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND try_cast(text AS DOUBLE) = 0 AS missing,
           CASE WHEN kind = 'BOOLEAN' THEN 1
                WHEN kind = 'DOUBLE' THEN try_cast(trunc(text::DOUBLE) AS BIGINT)
                WHEN regexp_full_match(text, ' *[+-]?\d+ *') THEN try_cast(text AS BIGINT)
           END AS number
    FROM members
)
SELECT request_id, item_no::INT AS item_no, id.number AS product_id, amount.number AS quantity, price AS unit_price,
       CASE WHEN id.missing THEN 'Product id is missing'
            WHEN amount.missing THEN 'Product quantity is missing'
            WHEN coalesce(id.number, 0) < 1 THEN 'Invalid product id'
            WHEN coalesce(amount.number, 0) NOT BETWEEN 1 AND 2147483647 THEN 'Invalid product quantity'
            WHEN price IS NULL THEN 'Invalid product'
       END || ' for request number ' || item_no || '.' AS fault
FROM (FROM read WHERE member = 'id') AS id
JOIN (FROM read WHERE member = 'quantity') AS amount USING (request_id, item_no)
LEFT JOIN products ON products.product_id = id.number
