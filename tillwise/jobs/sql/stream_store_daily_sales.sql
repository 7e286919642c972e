WITH sales AS (
    SELECT DISTINCT *, received_at > transaction_datetime + INTERVAL 24 HOUR AS late
    FROM transaction_feed
    WHERE revision = 1 AND NOT voided AND transaction_datetime IS NOT NULL AND transaction_store_id IS NOT NULL
)
SELECT transaction_store_id, transaction_datetime::DATE AS sales_date,
       count(*) FILTER (NOT late) AS receipt_count,
       sum(transaction_summ) FILTER (NOT late) AS revenue,
       (avg(transaction_summ) FILTER (NOT late))::DOUBLE AS average_check,
       count(*) FILTER (late) AS late_count
FROM sales
GROUP BY ALL
