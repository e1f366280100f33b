SELECT upload_id, line_no, fault AS message FROM ${checked_records} WHERE fault IS NOT NULL
