WITH asked AS MATERIALIZED (
    SELECT lower(coalesce(filters.name_filter, '')) AS name_filter,
           lower(coalesce(filters.category_filter, '')) AS category_filter, count(DISTINCT request_id) AS searches
    FROM request_log WHERE route = 'search' GROUP BY ALL
), found AS (
    SELECT name_filter, category_filter, product_id, category_id
    FROM asked
    JOIN products ON lower(product_name) LIKE '%' || name_filter || '%' ESCAPE '\'
    LEFT JOIN (product_categories JOIN categories USING (category_id)) USING (product_id)
    WHERE category_filter = '' OR lower(category_name) LIKE '%' || category_filter || '%' ESCAPE '\'
)
SELECT name_filter, category_filter, searches,
       count(DISTINCT product_id) AS product_count, count(DISTINCT category_id) AS category_count
FROM asked LEFT JOIN found USING (name_filter, category_filter)
GROUP BY ALL
