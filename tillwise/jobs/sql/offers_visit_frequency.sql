SELECT target_visits.*, group_name, offer_discount_depth
FROM target_visits
LEFT JOIN (SELECT * FROM chosen_rewards WHERE rules = 'visits') USING (customer_id)
