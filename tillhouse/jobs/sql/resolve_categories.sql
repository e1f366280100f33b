WITH mentioned AS (
    SELECT lower(spelling) AS name_key, first(spelling ORDER BY upload_id, line_no, place) AS spelling,
           count(*) AS mentions, count(DISTINCT upload_id) AS uploads
    FROM (
        SELECT upload_id, line_no, unnest(categories) AS spelling, generate_subscripts(categories, 1) AS place
        FROM ${parse_catalog}
    )
    GROUP BY name_key
)
SELECT name_key, min(category_id) AS category_id, count(category_id) = 0 AS is_new,
       coalesce(arg_min(category_name, category_id), spelling) AS name, mentions, uploads
FROM mentioned LEFT JOIN categories ON lower(category_name) = name_key
GROUP BY name_key, spelling, mentions, uploads
