-- Every field of the stored tables in file order. A text field's kind is its spelling rule.
SELECT table_name, len(fields) AS field_count, generate_subscripts(fields, 1) AS place,
       split_part(unnest(fields), ' ', 1) AS column_name, split_part(unnest(fields), ' ', 2) AS kind
FROM (VALUES
    ('personal_data', ['customer_id key', 'customer_name name', 'customer_surname name',
                       'customer_primary_email email', 'customer_primary_phone phone']),
    ('cards', ['customer_card_id key', 'customer_id parent']),
    ('sku_group', ['group_id key', 'group_name label']),
    ('product_matrix', ['sku_id key', 'sku_name label', 'group_id parent']),
    ('trade_points', ['transaction_store_id id', 'sku_id parent', 'sku_purchase_price money',
                      'sku_retail_price money']),
    ('card_transactions', ['transaction_id key', 'customer_card_id parent', 'transaction_summ money',
                           'transaction_datetime time', 'transaction_store_id id']),
    ('checks', ['transaction_id id', 'sku_id parent', 'sku_amount quantity', 'sku_summ money',
                'sku_summ_paid money', 'sku_discount money']),
    ('date_formation_analysis', ['analysis_formation time'])
) AS layouts (table_name, fields)
