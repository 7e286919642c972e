WITH targets AS (
    SELECT 1 AS check_method, customer_id, avg(transaction_summ)::DOUBLE * 1.5 AS required_check_measure
    FROM visits
    WHERE transaction_datetime::DATE BETWEEN DATE '2021-02-05' AND DATE '2022-04-21'
    GROUP BY customer_id
    UNION ALL
    SELECT 2, customer_id, avg(transaction_summ)::DOUBLE * 1.15
    FROM visits
    WHERE transaction_datetime IS NOT NULL AND dated_rank <= 100
    GROUP BY customer_id
)
SELECT check_method, customer_id, required_check_measure, group_name, offer_discount_depth
FROM targets
JOIN reward_determination_corrected USING (customer_id)
LEFT JOIN sku_group USING (group_id)
