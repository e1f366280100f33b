WITH items AS (
    SELECT DISTINCT item_id, text, regexp_extract_all(lower(text), '[\pL\pN\pM]+') AS terms FROM benchmark
), item_sets AS MATERIALIZED (
    SELECT row_number() OVER () AS item, item_id, least(len(terms), 5) AS width, list_distinct(
        [array_to_string(terms[i:i + width - 1], ' ') FOR i IN range(1, len(terms) - width + 2)]
    ) AS shingles
    FROM items WHERE len(terms) > 0
), wanted AS (
    SELECT item, item_id, len(shingles) AS item_shingles, unnest(shingles) AS shingle FROM item_sets
), texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(lower(text), '[\pL\pN\pM]+') AS terms
    FROM (SELECT DISTINCT doc_id, text FROM documents)
), runs AS (
    SELECT row_no, doc_id,
           [unnest(terms), unnest(terms[2:]), unnest(terms[3:]), unnest(terms[4:]), unnest(terms[5:])] AS run
    FROM texts
), held AS (
    SELECT DISTINCT row_no, doc_id, array_to_string(run[:width], ' ') AS shingle
    FROM runs, (SELECT DISTINCT width FROM item_sets)
)
SELECT doc_id, item_id, item_shingles, count(*) AS shared_shingles, count(*) / item_shingles AS containment
FROM held JOIN wanted USING (shingle)
GROUP BY row_no, doc_id, item, item_id, item_shingles
HAVING 100 * count(*) >= 80 * item_shingles
