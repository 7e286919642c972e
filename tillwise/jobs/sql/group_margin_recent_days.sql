SELECT customer_id, group_id, count(*) AS purchase_count, sum(margin)::DOUBLE AS group_margin
FROM history_rows
JOIN analysis_time ON transaction_datetime BETWEEN cut AND now
GROUP BY ALL
