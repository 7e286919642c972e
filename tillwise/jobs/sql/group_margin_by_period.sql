SELECT customer_id, group_id, classic_margin AS group_margin
FROM pair_facts
WHERE last_group_purchase_date >= (SELECT cut FROM analysis_time)
