WITH grammar AS (
    SELECT '(?:"(?:[^"]|"")*(?:"|\z))?[^,\n]*' AS field, '(' || field || '(?:,' || field || ')*)(\n|\z)' AS record
), cut AS (
    SELECT upload_id, field, unnest(texts) AS text, unnest(endings) AS ending, generate_subscripts(texts, 1) AS place
    FROM (
        SELECT *, regexp_extract_all(csv_text, record, 1) AS texts, regexp_extract_all(csv_text, record, 2) AS endings
        FROM catalog_uploads, grammar
    )
), split AS (
    SELECT upload_id, place, list_transform(
        regexp_extract_all(',' || if(ending = '', text, regexp_replace(text, '\r\z', '')), ',(' || field || ')', 1),
        lambda raw: if(
            raw LIKE '"%',
            replace(regexp_extract(raw, '^"((?:[^"]|"")*)', 1), '""', '"')
                || regexp_replace(raw, '^"(?:[^"]|"")*"?', ''),
            raw
        )
    ) AS found
    FROM cut
    WHERE text || ending <> ''
), read AS (
    SELECT *, if(len(found) = 3, found, NULL) AS fields,
           if(regexp_full_match(fields[3], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                  AND try_cast(fields[3] AS DOUBLE) > 0.001,
              try_cast(trim(fields[3]) AS DECIMAL(38, 2)), NULL) AS amount
    FROM split
)
SELECT upload_id, (place - 1)::INT AS line_no, fields IS NULL AS malformed,
       string_split(fields[1], '|') AS categories, fields[2] AS name, fields[3] AS price_text,
       if(amount > 0 AND amount < 10000000000000000, amount, NULL)::DECIMAL(18, 2) AS price
FROM read
