SELECT customer_id, group_id, offer_discount_depth
FROM customers_mart
LEFT JOIN (SELECT * FROM chosen_rewards WHERE rules = 'standard') USING (customer_id)
