SELECT table_name, 'foreign_key' AS rule, column_name, value, count(*) AS row_count
FROM checked_values
ANTI JOIN (SELECT * FROM checked_values WHERE kind = 'key') USING (column_name, value)
WHERE kind = 'parent' AND value IS NOT NULL
GROUP BY ALL
