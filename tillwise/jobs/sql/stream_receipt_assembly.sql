SELECT head.message_id, transaction_id, count(line_no) AS line_count, sum(sku_summ) AS lines_summ,
       coalesce(sum(sku_summ) = transaction_summ, false) AS balanced
FROM (SELECT DISTINCT * FROM transaction_feed) AS head
LEFT JOIN (SELECT DISTINCT * FROM check_feed) AS line
    ON line.message_id = head.message_id AND abs(epoch(line.received_at - head.received_at)) <= 3600
WHERE NOT voided
GROUP BY head.message_id, transaction_id, transaction_summ
