SELECT customer_id, required_check_measure, group_name, offer_discount_depth
FROM target_check
LEFT JOIN (SELECT * FROM chosen_rewards WHERE rules = 'period') USING (customer_id)
