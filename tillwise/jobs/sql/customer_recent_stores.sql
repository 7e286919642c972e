SELECT customer_id, visit_rank, transaction_id, transaction_datetime, transaction_store_id
FROM visits
WHERE visit_rank <= 3
