SELECT customer_id, group_id, transaction_id,
       lag(transaction_id) OVER purchases AS previous_transaction_id,
       epoch(transaction_datetime - lag(transaction_datetime) OVER purchases) / 86400 AS gap_days,
       abs(gap_days - group_frequency) / group_frequency AS deviation
FROM history_rows
JOIN periods_mart USING (customer_id, group_id)
WHERE transaction_datetime IS NOT NULL
WINDOW purchases AS (PARTITION BY customer_id, group_id ORDER BY transaction_datetime, transaction_id)
QUALIFY previous_transaction_id IS NOT NULL
