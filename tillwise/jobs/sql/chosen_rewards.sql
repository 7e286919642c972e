-- Under each set of rules, the reward of every customer who gets one.
SELECT rules, customer_id, group_id, group_name, discount_depth AS offer_discount_depth
FROM reward_options
JOIN sku_group USING (group_id)
WHERE affordable
QUALIFY row_number() OVER (PARTITION BY rules, customer_id ORDER BY group_affinity_index DESC, group_id) = 1
