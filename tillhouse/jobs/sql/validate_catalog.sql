SELECT upload_id, csv_text IS NOT NULL AND fault IS NULL AS accepted, line_no,
       if(csv_text IS NULL, 'Field file is missing.', fault) AS message
FROM catalog_uploads
LEFT JOIN (
    SELECT upload_id, min(line_no) AS line_no, arg_min(fault, line_no) AS fault
    FROM ${checked_records} WHERE fault IS NOT NULL GROUP BY upload_id
) USING (upload_id)
