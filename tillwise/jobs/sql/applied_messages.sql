-- The winning messages that change the stored receipts.
SELECT *
FROM winning_messages
WHERE voided OR (
    transaction_store_id IS NOT NULL
    AND customer_card_id IN (SELECT customer_card_id FROM cards)
    AND message_id NOT IN (SELECT message_id FROM check_feed ANTI JOIN product_matrix USING (sku_id))
)
