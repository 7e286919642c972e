-- Every field of every readable delivered line, with its value if its column can hold it.
WITH split AS (
    SELECT line_id, table_name, file_name, field_delimiter,
           regexp_extract_all(
               field_delimiter || line_text,
               replace('D((?:"[^"]*"?|[^"D])*)', 'D', printf('\x{%x}', unicode(field_delimiter))),
               1
           ) AS fields,
           len(regexp_extract_all(line_text, '"')) % 2 = 0 AS quotes_closed
    FROM import_lines
    WHERE line_text <> '' AND length(field_delimiter) = 1
), unquoted AS (
    SELECT *,
           if(field LIKE '"%', replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"'), nullif(field, 'NULL'))
               AS text
    FROM (SELECT *, generate_subscripts(fields, 1) AS place, unnest(fields) AS field FROM split)
)
SELECT line_id, table_name, file_name, field_delimiter, column_name, kind, text,
       len(fields) = field_count AND quotes_closed AS complete,
       CASE
           WHEN kind IN ('key', 'parent', 'id') AND regexp_full_match(text, '-?\d+')
               THEN try_cast(text AS BIGINT)::VARCHAR
           WHEN kind = 'money' AND regexp_full_match(text, '-?\d+(\.\d{1,13}0*)?')
               THEN try_cast(text AS DECIMAL(24, 13))::VARCHAR
           WHEN kind = 'quantity' AND regexp_full_match(text, '-?\d+(\.\d{1,9}0*)?')
               THEN try_cast(text AS DECIMAL(18, 9))::VARCHAR
           WHEN kind = 'time' AND regexp_full_match(text, '\d\d\.\d\d\.\d{4} ([01]?\d|2[0-3]):\d\d:[0-5]\d')
               THEN try_strptime(text, '%d.%m.%Y %H:%M:%S')::VARCHAR
           WHEN kind IN (SELECT rule FROM spelling_rules) THEN text
       END AS value
FROM unquoted
JOIN table_fields USING (table_name, place)
