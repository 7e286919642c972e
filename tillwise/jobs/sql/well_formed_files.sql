-- The records of the delivered files that hold no malformed line.
SELECT *
FROM delivered_records
ANTI JOIN import_parse_report USING (table_name, file_name)
