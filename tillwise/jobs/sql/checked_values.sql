-- The values of all constrained columns, from stored rows and from well-formed delivered lines.
WITH stored AS (
    SELECT 'personal_data' AS table_name, COLUMNS(*)::VARCHAR FROM personal_data
    UNION ALL BY NAME SELECT 'cards' AS table_name, COLUMNS(*)::VARCHAR FROM cards
    UNION ALL BY NAME SELECT 'sku_group' AS table_name, COLUMNS(*)::VARCHAR FROM sku_group
    UNION ALL BY NAME SELECT 'product_matrix' AS table_name, COLUMNS(*)::VARCHAR FROM product_matrix
    UNION ALL BY NAME SELECT 'trade_points' AS table_name, COLUMNS('_id$')::VARCHAR FROM trade_points
    UNION ALL BY NAME SELECT 'card_transactions' AS table_name, COLUMNS('_id$')::VARCHAR FROM card_transactions
    UNION ALL BY NAME SELECT 'checks' AS table_name, COLUMNS('_id$')::VARCHAR FROM checks
)
SELECT table_name, column_name, kind, value
FROM (UNPIVOT stored ON COLUMNS(* EXCLUDE table_name) INTO NAME column_name VALUE value)
JOIN table_fields USING (table_name, column_name)
UNION ALL
SELECT table_name, column_name, kind, value
FROM delivered_fields
ANTI JOIN import_parse_report USING (line_id)
