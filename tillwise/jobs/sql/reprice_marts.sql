-- The purchase history at the prices that the deliveries leave.
SELECT customer_id, transaction_id, transaction_datetime, group_id,
       sum(sku_purchase_price::DECIMAL(29, 13) * sku_amount)::DOUBLE AS group_cost,
       sum(sku_summ) AS group_summ, sum(sku_summ_paid) AS group_summ_paid
FROM checks
JOIN visits USING (transaction_id)
JOIN product_matrix USING (sku_id)
JOIN upsert_price_list USING (transaction_store_id, sku_id)
GROUP BY customer_id, transaction_id, transaction_datetime, transaction_store_id, group_id
