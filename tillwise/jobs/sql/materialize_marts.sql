WITH mart_rows AS (
    SELECT 'purchase_history' AS mart, customer_id, [UNPACK(COLUMNS(*)::VARCHAR)] AS fields
    FROM purchase_history_mart
    UNION ALL SELECT 'periods', customer_id, [UNPACK(COLUMNS(*)::VARCHAR)] FROM periods_mart
    UNION ALL SELECT 'customers', customer_id, [UNPACK(COLUMNS(*)::VARCHAR)] FROM customers_mart
    UNION ALL SELECT 'groups', customer_id, [UNPACK(COLUMNS(*)::VARCHAR)] FROM groups_mart
)
SELECT mart, count(customer_id) AS row_count, count(DISTINCT customer_id) AS customer_count,
       coalesce(sum(len(fields) - list_count(fields)), 0)::BIGINT AS null_fields
FROM (VALUES ('purchase_history'), ('periods'), ('customers'), ('groups')) AS marts (mart)
LEFT JOIN mart_rows USING (mart)
GROUP BY mart
