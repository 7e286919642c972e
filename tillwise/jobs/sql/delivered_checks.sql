-- The well-formed delivered receipt lines.
SELECT line_id, file_name,
       field['transaction_id']::BIGINT AS transaction_id,
       parent_key AS sku_id,
       field['sku_amount']::DECIMAL(18, 9) AS sku_amount,
       field['sku_summ']::DECIMAL(24, 13) AS sku_summ,
       field['sku_summ_paid']::DECIMAL(24, 13) AS sku_summ_paid,
       field['sku_discount']::DECIMAL(24, 13) AS sku_discount
FROM delivered_records
WHERE table_name = 'checks'
