-- The receipt headers after the feed.
SELECT * FROM card_transactions ANTI JOIN applied_messages USING (transaction_id)
UNION ALL
SELECT transaction_id, customer_card_id, transaction_summ, transaction_datetime, transaction_store_id
FROM applied_messages
WHERE NOT voided
