WITH records AS (
    SELECT 'personal_data' AS table_name, [UNPACK(COLUMNS(*)::VARCHAR)] AS fields,
           concat(customer_name, customer_surname, customer_primary_email, customer_primary_phone) AS text
    FROM personal_data
    UNION ALL SELECT 'cards', [UNPACK(COLUMNS(*)::VARCHAR)], '' FROM cards
    UNION ALL SELECT 'sku_group', [UNPACK(COLUMNS(*)::VARCHAR)], group_name FROM sku_group
    UNION ALL SELECT 'product_matrix', [UNPACK(COLUMNS(*)::VARCHAR)], sku_name FROM product_matrix
    UNION ALL SELECT 'trade_points', [UNPACK(COLUMNS(*)::VARCHAR)], '' FROM trade_points
    UNION ALL SELECT 'card_transactions', [UNPACK(COLUMNS(*)::VARCHAR)], '' FROM card_transactions
    UNION ALL SELECT 'checks', [UNPACK(COLUMNS(*)::VARCHAR)], '' FROM checks
    UNION ALL SELECT 'date_formation_analysis', [analysis_formation::VARCHAR], '' FROM date_formation_analysis
)
SELECT table_name, unnest(['csv', 'tsv']) AS file_format, count(fields) AS row_count,
       coalesce(sum(len(fields) - list_count(fields)), 0)::BIGINT AS null_fields,
       coalesce(sum(length(text)), 0)::BIGINT AS text_length
FROM (SELECT DISTINCT table_name FROM table_fields)
LEFT JOIN records USING (table_name)
GROUP BY table_name
