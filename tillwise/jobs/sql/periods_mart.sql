SELECT customer_id, group_id,
       min(transaction_datetime) AS first_group_purchase_date,
       max(transaction_datetime) AS last_group_purchase_date,
       count(*) AS group_purchase,
       (epoch(last_group_purchase_date - first_group_purchase_date) / 86400 + 1) / group_purchase AS group_frequency,
       if(max(sku_discount) = 0, 0, min(nullif(sku_discount, 0)::DOUBLE / nullif(sku_summ, 0)::DOUBLE))
           AS group_min_discount
FROM priced_lines
SEMI JOIN sku_group USING (group_id)
GROUP BY customer_id, group_id
