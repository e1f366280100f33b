-- DuckDB counts edits in bytes, so each pair is first respelled with one byte per code point.
WITH names AS (
    SELECT product_id, price, trim(regexp_replace(lower(product_name), ' +', ' ', 'g'), ' ') AS name FROM products
), pairs AS MATERIALIZED (
    SELECT one.product_id, other.product_id AS other_product_id, one.price = other.price AS same_price,
           one.name, other.name AS other_name
    FROM names AS one JOIN names AS other ON one.product_id < other.product_id
    WHERE CASE WHEN abs(length(one.name) - length(other.name)) <= 2 THEN levenshtein(one.name, other.name) <= 8 END
), respelled AS (
    SELECT *, array_to_string(list_distinct(string_split(name || other_name, '')), '') AS letters,
           (SELECT string_agg(chr(code::INT), '') FROM range(1, 128) AS codes(code)) AS bytes
    FROM pairs
)
SELECT product_id, other_product_id,
       levenshtein(translate(name, letters, bytes), translate(other_name, letters, bytes))::INT AS distance, same_price
FROM respelled WHERE distance <= 2
