-- Each record with the fault it has whatever other uploads hold.
SELECT *, CASE
    WHEN malformed THEN 'Incorrect number of values on line ' || line_no || '.'
    WHEN price IS NULL THEN 'Incorrect price on line ' || line_no || '.'
    WHEN lower(name) IN (SELECT lower(product_name) FROM products)
        OR line_no > min(line_no) OVER (PARTITION BY upload_id, lower(name))
        THEN 'Product ' || name || ' already exists.'
END AS fault
FROM ${parse_catalog}
