SELECT * EXCLUDE (line_id)
FROM delivered_checks
SEMI JOIN well_formed_files USING (line_id)
