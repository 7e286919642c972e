WITH wishes AS (
    SELECT rules, customer_id, first(group_id ORDER BY group_affinity_index DESC, group_id) AS first_choice
    FROM reward_options
    GROUP BY rules, customer_id
)
SELECT churn_limit, share_limit, margin_share,
       (SELECT count(*) FROM customers_mart) AS customer_count,
       count(group_id) AS rewarded_count,
       count(*) FILTER (offer_discount_depth = 0) AS zero_depth_count,
       count(*) FILTER (group_id <> first_choice) AS fallback_count,
       avg(offer_discount_depth) AS mean_depth
FROM reward_rules
LEFT JOIN chosen_rewards USING (rules)
LEFT JOIN wishes USING (rules, customer_id)
GROUP BY churn_limit, share_limit, margin_share
