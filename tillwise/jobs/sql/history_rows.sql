-- The purchase history with exact costs and margins.
SELECT customer_id, transaction_id, transaction_datetime, transaction_store_id, group_id,
       sum(sku_purchase_price::DECIMAL(29, 13) * sku_amount) AS cost,
       sum(sku_summ) AS gross,
       sum(sku_summ_paid) AS paid,
       paid::DECIMAL(38, 22) - cost AS margin,
       count(*) FILTER (sku_discount > 0) > 0 AS discounted
FROM priced_lines
GROUP BY customer_id, transaction_id, transaction_datetime, transaction_store_id, group_id
