SELECT table_name, 'not_null' AS rule, column_name, value, count(*) AS row_count
FROM checked_values
WHERE kind IN ('key', 'parent', 'id') AND value IS NULL
GROUP BY ALL
