-- The well-formed delivered lines, with their values by column name and the row-level rules they break.
SELECT line_id, table_name, file_name, field_delimiter,
       map(list(column_name), list(value)) AS field,
       any_value(value) FILTER (kind = 'key')::BIGINT AS own_key,
       any_value(value) FILTER (kind = 'parent')::BIGINT AS parent_key,
       bool_or(kind IN ('key', 'parent', 'id') AND value IS NULL) AS null_id,
       count(*) FILTER (NOT regexp_full_match(value, pattern)) > 0 AS bad_text
FROM delivered_fields
ANTI JOIN import_parse_report USING (line_id)
LEFT JOIN spelling_rules ON kind = rule
GROUP BY line_id, table_name, file_name, field_delimiter
