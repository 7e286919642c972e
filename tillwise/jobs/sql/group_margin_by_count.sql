SELECT customer_id, group_id, classic_margin AS group_margin
FROM pair_facts AS pair
WHERE EXISTS (
    SELECT 1
    FROM visits
    WHERE visits.customer_id = pair.customer_id
      AND visit_rank <= 4
      AND transaction_id IN (SELECT transaction_id FROM history_rows)
      AND transaction_datetime BETWEEN (SELECT cut FROM analysis_time) AND last_group_purchase_date
)
