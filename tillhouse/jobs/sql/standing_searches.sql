SELECT search_no, category_filter, '%' || lower(name_filter) || '%' AS name_pattern,
       '%' || lower(category_filter) || '%' AS category_pattern
FROM (
    VALUES (1, '', ''), (2, 'lamp', ''), (3, '', 'garden'), (4, 'o_k', 'KITCHEN'), (5, 'CRÈME%er', ''), (6, '100\%', '')
) AS searches(search_no, name_filter, category_filter)
