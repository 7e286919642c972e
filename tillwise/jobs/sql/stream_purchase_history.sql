SELECT customer_id, transaction_id, transaction_datetime, group_id,
       sum(sku_purchase_price::DECIMAL(29, 13) * sku_amount)::DOUBLE AS group_cost,
       sum(sku_summ) AS group_summ,
       sum(sku_summ_paid) AS group_summ_paid
FROM current_feed_lines
JOIN stream_current_transactions USING (transaction_id)
JOIN cards USING (customer_card_id)
JOIN product_matrix USING (sku_id)
JOIN trade_points USING (transaction_store_id, sku_id)
GROUP BY ALL
