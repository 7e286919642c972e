SELECT * FROM spelling_violations
UNION ALL SELECT * FROM validate_not_null
UNION ALL SELECT * FROM validate_primary_keys
UNION ALL SELECT * FROM validate_foreign_keys
UNION ALL
SELECT 'date_formation_analysis', 'single_date', 'analysis_formation', max(analysis_formation)::VARCHAR,
       count(analysis_formation)
FROM date_formation_analysis
HAVING count(analysis_formation) <> 1
