SELECT product_id, survivor AS category_id, spelling AS category_name, min(link_id) AS link_id, count(*) AS merged_links
FROM product_categories
JOIN (
    SELECT category_id, first(category_id) OVER same AS survivor, first(category_name) OVER same AS spelling
    FROM categories
    WINDOW same AS (PARTITION BY trim(lower(category_name), ' ') ORDER BY category_id)
) USING (category_id)
GROUP BY product_id, survivor, spelling
