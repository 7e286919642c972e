WITH starts AS (
    SELECT customer_id, transaction_store_id, transaction_datetime AS trip_start
    FROM visits
    WHERE transaction_datetime IS NOT NULL
    QUALIFY coalesce(
        transaction_datetime - INTERVAL 60 MINUTE
            > lag(transaction_datetime) OVER (PARTITION BY customer_id, transaction_store_id ORDER BY trip_start),
        true
    )
)
SELECT visits.customer_id, visits.transaction_store_id, trip_start, max(transaction_datetime) AS trip_end,
       count(*) AS transaction_count, sum(transaction_summ) AS trip_summ
FROM visits
ASOF JOIN starts
    ON visits.customer_id = starts.customer_id
    AND visits.transaction_store_id = starts.transaction_store_id
    AND transaction_datetime >= trip_start
GROUP BY ALL
