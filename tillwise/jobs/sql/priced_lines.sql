SELECT customer_id, transaction_id, transaction_datetime, transaction_store_id, group_id, sku_id,
       sku_amount, sku_summ, sku_summ_paid, sku_discount, sku_purchase_price, sku_retail_price
FROM checks
JOIN visits USING (transaction_id)
JOIN product_matrix USING (sku_id)
JOIN trade_points USING (transaction_store_id, sku_id)
