WITH horizons AS (
    SELECT unnest([0, 30, 90]) AS days_ahead
), later_groups AS (
    SELECT days_ahead, customer_id, group_id, discount_depth, group_purchase / receipts_meanwhile AS affinity,
           round((idle_days + days_ahead) / group_frequency, 12) AS churn,
           group_discount_share < 70 AND discount_depth < round(max_discount, 12) AS is_affordable
    FROM pair_facts
    JOIN groups_mart USING (customer_id, group_id)
    JOIN reward_discount_limits USING (customer_id, group_id), horizons
), prospects AS (
    SELECT days_ahead, customer_id, count(*) FILTER (churn > 3) AS lapsed,
           first({group_id: group_id, depth: discount_depth} ORDER BY affinity DESC, group_id)
               FILTER (churn <= 3 AND is_affordable) AS reward
    FROM later_groups
    GROUP BY ALL
), later_customers AS (
    SELECT *, customer_inactive_period + days_ahead AS inactive, inactive / nullif(customer_frequency, 0) AS churn
    FROM customers_mart, horizons
)
SELECT days_ahead, customer_id, inactive AS customer_inactive_period, churn AS customer_churn_rate,
       if(churn >= 0, 9 * list_position(['Low', 'Medium', 'High'], customer_average_check_segment)
           + 3 * list_position(['Rarely', 'Occasionally', 'Often'], customer_frequency_segment)
           + (round(churn, 12) >= 2)::INTEGER + (round(churn, 12) >= 5)::INTEGER - 11, NULL) AS customer_segment,
       coalesce(lapsed, 0) AS lapsed_groups, reward.group_id AS reward_group_id, reward.depth AS offer_discount_depth
FROM later_customers
LEFT JOIN prospects USING (days_ahead, customer_id)
