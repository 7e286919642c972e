SELECT merged_transactions.*, count(sku_id) AS line_count, sum(sku_summ_paid) AS summ_paid
FROM merged_transactions
LEFT JOIN merged_checks USING (transaction_id)
GROUP BY ALL
