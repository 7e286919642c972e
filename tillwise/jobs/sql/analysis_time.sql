-- The analysis date, and the start of the 100 days before it.
SELECT max(analysis_formation) AS now, max(analysis_formation) - INTERVAL 100 DAY AS cut
FROM date_formation_analysis
