-- Every customer with the group and the discount in percent of their reward; both null if no group qualifies.
(churn_limit DOUBLE, share_limit DOUBLE, margin_share DOUBLE)
RETURNS TABLE (customer_id BIGINT, group_id BIGINT, offer_discount_depth DOUBLE)
RETURN
SELECT customer_id, group_id, offer_discount_depth
FROM $database.customers
LEFT JOIN ($best_rewards) USING (customer_id)
