-- The lines of the feed's current receipts, each once.
SELECT transaction_id, sku_id, sku_amount, sku_summ, sku_summ_paid, sku_discount
FROM (SELECT DISTINCT * FROM check_feed)
JOIN stream_current_transactions USING (message_id)
