SELECT CASE grouping(transaction_store_id, group_id) WHEN 0 THEN 'group' WHEN 1 THEN 'store' ELSE 'month' END AS grain,
       sales_month, transaction_store_id, group_id,
       sum(paid) AS summ_paid,
       sum(margin)::DOUBLE AS margin,
       count(DISTINCT transaction_id) AS transaction_count,
       count(DISTINCT customer_id) AS customer_count
FROM (SELECT *, date_trunc('month', transaction_datetime)::DATE AS sales_month FROM history_rows)
WHERE sales_month IS NOT NULL
GROUP BY sales_month, ROLLUP (transaction_store_id, group_id)
