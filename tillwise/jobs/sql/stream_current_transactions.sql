SELECT transaction_id, message_id, revision, customer_card_id, transaction_summ, transaction_datetime,
       transaction_store_id
FROM winning_messages
WHERE NOT voided
