SELECT customer_id, transaction_store_id,
       count(*) AS transaction_count,
       count(*) / sum(count(*)) OVER (PARTITION BY customer_id) AS store_share,
       max(transaction_datetime) AS last_visit,
       row_number() OVER (
           PARTITION BY customer_id
           ORDER BY count(*) DESC, max(transaction_datetime) DESC NULLS FIRST, transaction_store_id
       )::INTEGER AS store_rank
FROM visits
GROUP BY customer_id, transaction_store_id
