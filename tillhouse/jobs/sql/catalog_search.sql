SELECT search_no, cards.*
FROM ${standing_searches} JOIN ${product_cards} AS cards ON lower(name) LIKE name_pattern ESCAPE '\'
WHERE category_filter = '' OR EXISTS (
    FROM ${product_labels} AS labels
    WHERE labels.product_id = cards.product_id AND lower(category_name) LIKE category_pattern ESCAPE '\'
)
