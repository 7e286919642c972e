WITH winners AS (
    SELECT field['transaction_store_id']::BIGINT AS transaction_store_id, parent_key AS sku_id,
           field['sku_purchase_price']::DECIMAL(24, 13) AS sku_purchase_price,
           field['sku_retail_price']::DECIMAL(24, 13) AS sku_retail_price
    FROM delivered_records
    WHERE table_name = 'trade_points' AND NOT null_id AND parent_key IN (SELECT sku_id FROM product_matrix)
    QUALIFY line_id = max(line_id) OVER (PARTITION BY field['transaction_store_id'], parent_key)
)
SELECT *, 'replaced' AS change_kind FROM winners SEMI JOIN trade_points USING (transaction_store_id, sku_id)
UNION ALL
SELECT *, 'inserted' FROM winners ANTI JOIN trade_points USING (transaction_store_id, sku_id)
UNION ALL
SELECT *, 'kept' FROM trade_points ANTI JOIN winners USING (transaction_store_id, sku_id)
