SELECT transaction_id,
       concat_ws(
           ';',
           transaction_id,
           customer_card_id,
           coalesce(regexp_replace(transaction_summ::VARCHAR, '\.?0*$', ''), 'NULL'),
           coalesce(strftime(transaction_datetime, '%d.%m.%Y %H:%M:%S'), 'NULL'),
           transaction_store_id
       ) AS line_text
FROM card_transactions
