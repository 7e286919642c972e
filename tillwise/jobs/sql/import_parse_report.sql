WITH readable AS (
    SELECT line_id, bool_and(complete) AS complete, bool_or(text IS NOT NULL AND value IS NULL) AS bad_value
    FROM delivered_fields
    GROUP BY line_id
)
SELECT line_id, table_name, file_name,
       CASE
           WHEN complete IS NULL THEN 'unreadable'
           WHEN NOT complete THEN 'field_count'
           WHEN bad_value THEN 'bad_value'
       END AS reason
FROM import_lines
LEFT JOIN readable USING (line_id)
WHERE reason IS NOT NULL
