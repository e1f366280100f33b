WITH imported AS MATERIALIZED ${imported_records}, failures AS (
    SELECT upload_id, min(line_no) AS line_no,
           arg_min(coalesce(fault, 'Product ' || name || ' already exists.'), line_no) AS fault
    FROM ${checked_records} AS own
    WHERE fault IS NOT NULL
       OR EXISTS (FROM imported WHERE lower(imported.name) = lower(own.name) AND imported.upload_id < own.upload_id)
    GROUP BY upload_id
), creators AS (
    SELECT min(upload_id) AS creator
    FROM (SELECT upload_id, lower(unnest(categories)) AS name_key FROM imported)
    WHERE name_key NOT IN (SELECT lower(category_name) FROM categories)
    GROUP BY name_key
)
SELECT upload_id, csv_text IS NOT NULL AND fault IS NULL AS accepted, line_no,
       if(csv_text IS NULL, 'Field file is missing.', fault) AS message,
       (SELECT count(*) FROM imported WHERE imported.upload_id = catalog_uploads.upload_id)::INT AS products_added,
       (SELECT count(*) FROM creators WHERE creator = catalog_uploads.upload_id)::INT AS categories_added
FROM catalog_uploads LEFT JOIN failures USING (upload_id)
