SELECT table_name, 'primary_key' AS rule, column_name, value, count(*) AS row_count
FROM checked_values
WHERE kind = 'key' AND value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
