SELECT customer_id, count(*) AS transaction_count, max(transaction_datetime) AS last_visit,
       customer_average_check, customer_frequency, customer_primary_store
FROM visits
JOIN customers_mart USING (customer_id)
GROUP BY ALL
