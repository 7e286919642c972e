-- Under each set of rules, the eligible groups and whether their margin can pay for the discount.
SELECT rules, customer_id, group_id, group_affinity_index, discount_depth,
       discount_depth < round(group_margin * margin_share / 100 / purchase_count, 12) AS affordable
FROM groups_mart
JOIN reward_discount_limits USING (customer_id, group_id)
JOIN reward_rules ON group_churn_rate <= churn_limit AND group_discount_share < share_limit
