WITH campaign_visits AS (
    SELECT customer_id, list(transaction_datetime ORDER BY transaction_datetime) AS times
    FROM stream_current_transactions
    JOIN cards USING (customer_card_id)
    WHERE transaction_datetime::DATE BETWEEN DATE '2022-09-01' AND DATE '2022-09-30'
    GROUP BY customer_id
)
SELECT customer_id, required_transactions_count, coalesce(len(times), 0) AS visit_count,
       times[required_transactions_count] AS reached_at
FROM offers_visit_frequency
LEFT JOIN campaign_visits USING (customer_id)
WHERE required_transactions_count IS NOT NULL AND offer_discount_depth IS NOT NULL
