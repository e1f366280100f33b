WITH searches AS (SELECT DISTINCT request_id AS search_id, ts, email, filters FROM request_log WHERE route = 'search')
SELECT request_id, count(search_id) OVER (PARTITION BY request_id) AS searches_before, search_id,
       filters.name_filter, filters.category_filter
FROM (SELECT DISTINCT * FROM order_requests) AS sent
LEFT JOIN searches
    ON lower(searches.email) = lower(sent.email) AND searches.ts BETWEEN sent.ts - INTERVAL 30 MINUTE AND sent.ts
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY searches.ts DESC, search_id DESC) = 1
