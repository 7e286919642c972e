WITH targets AS (
    SELECT customer_id, avg(transaction_summ)::DOUBLE * 1.15 AS required_check_measure
    FROM visits
    WHERE transaction_id IN (
        SELECT transaction_id
        FROM card_transactions
        QUALIFY row_number() OVER (ORDER BY transaction_datetime DESC NULLS FIRST, transaction_id DESC) <= 100
    )
    GROUP BY customer_id
)
SELECT customer_id, required_check_measure, group_name, offer_discount_depth
FROM targets
LEFT JOIN (SELECT * FROM chosen_rewards WHERE rules = 'standard') USING (customer_id)
