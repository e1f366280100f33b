-- The records of accepted uploads. Uploads without a fault of their own take their turn one by one.
WITH RECURSIVE records AS MATERIALIZED ${checked_records}, sound AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY upload_id) AS turn, upload_id, list(lower(name)) AS names
    FROM records GROUP BY upload_id HAVING count(fault) = 0
), served(turn, upload_id, accepted, taken) AS (
    SELECT 0::BIGINT, NULL::BIGINT, false, []::VARCHAR[]
    UNION ALL
    SELECT sound.turn, sound.upload_id, NOT list_has_any(names, taken),
           CASE WHEN list_has_any(names, taken) THEN taken ELSE taken || names END
    FROM served JOIN sound ON sound.turn = served.turn + 1
)
SELECT * FROM records WHERE upload_id IN (SELECT upload_id FROM served WHERE accepted)
