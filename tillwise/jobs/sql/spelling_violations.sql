-- The stored and delivered values that break a spelling rule.
SELECT table_name, rule, column_name, value, count(*) AS row_count
FROM checked_values
JOIN spelling_rules ON kind = rule
WHERE NOT regexp_full_match(value, pattern)
GROUP BY ALL
