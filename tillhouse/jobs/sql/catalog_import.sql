WITH mentions AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY upload_id, line_no, place) AS turn
    FROM (
        SELECT upload_id, line_no, name, price, lower(unnest(categories)) AS name_key,
               generate_subscripts(categories, 1) AS place
        FROM ${imported_records}
    )
), stored AS (
    SELECT lower(category_name) AS name_key, min(category_id) AS category_id FROM categories GROUP BY name_key
), created AS (
    SELECT name_key, (SELECT coalesce(max(category_id), 0) FROM categories) + row_number() OVER (ORDER BY min(turn))
    FROM mentions ANTI JOIN stored USING (name_key) GROUP BY name_key
)
SELECT (SELECT coalesce(max(product_id), 0)
FROM products) + row_number() OVER (ORDER BY upload_id, line_no) AS product_id,
       upload_id, name, price, list(category_id ORDER BY place) AS category_ids
FROM mentions JOIN (FROM stored UNION ALL FROM created) USING (name_key)
GROUP BY upload_id, line_no, name, price
