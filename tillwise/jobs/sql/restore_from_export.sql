-- Each record with its texts, their spelling rules, and whether its parent is missing from the original tables.
WITH records AS (
    SELECT 'personal_data' AS table_name, [UNPACK(COLUMNS(*)::VARCHAR)] AS fields,
           [customer_name, customer_surname, customer_primary_email, customer_primary_phone] AS texts,
           ['name', 'name', 'email', 'phone'] AS rules, false AS is_orphan
    FROM personal_data
    UNION ALL
    SELECT 'cards', [UNPACK(COLUMNS(*)::VARCHAR)], [], [], customer_id NOT IN (SELECT customer_id FROM personal_data)
    FROM cards
    UNION ALL
    SELECT 'sku_group', [UNPACK(COLUMNS(*)::VARCHAR)], [group_name], ['label'], false FROM sku_group
    UNION ALL
    SELECT 'product_matrix', [UNPACK(COLUMNS(*)::VARCHAR)], [sku_name], ['label'],
           group_id NOT IN (SELECT group_id FROM sku_group)
    FROM product_matrix
    UNION ALL
    SELECT 'trade_points', [UNPACK(COLUMNS(*)::VARCHAR)], [], [], sku_id NOT IN (SELECT sku_id FROM product_matrix)
    FROM trade_points
    UNION ALL
    SELECT 'card_transactions', [UNPACK(COLUMNS(*)::VARCHAR)], [], [],
           customer_card_id NOT IN (SELECT customer_card_id FROM cards)
    FROM card_transactions
    UNION ALL
    SELECT 'checks', [UNPACK(COLUMNS(*)::VARCHAR)], [], [], sku_id NOT IN (SELECT sku_id FROM product_matrix)
    FROM checks
    UNION ALL
    SELECT 'date_formation_analysis', [analysis_formation::VARCHAR], [], [], false FROM date_formation_analysis
), judged AS (
    SELECT *, is_orphan OR EXISTS (
        SELECT * FROM (SELECT unnest(texts) AS text, unnest(rules) AS rule) JOIN spelling_rules USING (rule)
        WHERE NOT regexp_full_match(text, pattern)
    ) AS is_bad
    FROM records
), families AS (
    SELECT *
    FROM (VALUES
        ('personal_data', []), ('cards', ['personal_data']), ('card_transactions', ['cards', 'personal_data']),
        ('sku_group', []), ('product_matrix', ['sku_group']), ('trade_points', ['product_matrix', 'sku_group']),
        ('checks', ['product_matrix', 'sku_group']), ('date_formation_analysis', [])
    ) AS known (table_name, ancestors)
), counted AS (
    SELECT table_name, ancestors, count(fields) AS record_count, count(*) FILTER (is_bad) AS own_faults,
           count(*) FILTER (regexp_matches(array_to_string(texts, ''), '[\r\n]')) AS multiline_records,
           sum(len(fields) - list_count(fields)) AS nulls, sum(length(array_to_string(texts, ''))) AS characters
    FROM families
    LEFT JOIN judged USING (table_name)
    GROUP BY ALL
), inherited AS (
    SELECT *, list_has_any(ancestors, list(table_name) FILTER (own_faults > 0) OVER ()) AS has_no_parents FROM counted
)
SELECT table_name, record_count, multiline_records, if(has_no_parents, record_count, own_faults) AS bad_records,
       bad_records = 0 AS restored, if(restored, coalesce(nulls, 0), 0)::BIGINT AS null_fields,
       if(restored, coalesce(characters, 0), 0)::BIGINT AS text_length
FROM inherited
