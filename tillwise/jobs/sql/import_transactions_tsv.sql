SELECT file_name,
       field['transaction_id']::BIGINT AS transaction_id,
       field['customer_card_id']::BIGINT AS customer_card_id,
       field['transaction_summ']::DECIMAL(24, 13) AS transaction_summ,
       field['transaction_datetime']::TIMESTAMP AS transaction_datetime,
       field['transaction_store_id']::BIGINT AS transaction_store_id
FROM well_formed_files
WHERE table_name = 'card_transactions' AND field_delimiter = chr(9)
