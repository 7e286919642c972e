SELECT customer_id, group_id, count(*) AS purchase_count, sum(margin)::DOUBLE AS group_margin
FROM history_rows
WHERE transaction_datetime IS NOT NULL
  AND transaction_id IN (SELECT transaction_id FROM visits WHERE dated_rank <= 4)
GROUP BY ALL
