SELECT request_id, email, ts, document -> '$.address' AS address,
       CASE WHEN json_type(document, '$.requests') = 'ARRAY' THEN document -> '$.requests[*]' ELSE [] END AS items
FROM (SELECT DISTINCT request_id, email, ts, if(json_valid(body), body, '{}') AS document FROM order_requests)
