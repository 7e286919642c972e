WITH fields AS (
    SELECT customer_id, generate_subscripts(texts, 1) AS place, unnest(texts) AS text
    FROM (SELECT customer_id, [UNPACK(COLUMNS(*)::VARCHAR)] AS texts FROM personal_data)
)
SELECT string_agg(
           CASE
               WHEN text IS NULL THEN 'NULL'
               WHEN regexp_matches(text, '["|\r\n]|^NULL$') THEN '"' || replace(text, '"', '""') || '"'
               ELSE text
           END,
           '|' ORDER BY place
       ) AS line_text
FROM fields
GROUP BY customer_id
