-- Offers that ask for more visits: the targets of `target_visits` with the rewards of `reward_determination`.
(first_day DATE, last_day DATE, added_visits INT, churn_limit DOUBLE, share_limit DOUBLE, margin_share DOUBLE)
RETURNS TABLE (
    customer_id BIGINT, start_date DATE, end_date DATE, required_transactions_count BIGINT,
    group_name STRING, offer_discount_depth DOUBLE
)
RETURN
SELECT customer_id, start_date, end_date, required_transactions_count, group_name, offer_discount_depth
FROM ($target_visits)
LEFT JOIN (SELECT * FROM ($best_rewards) JOIN $database.sku_group USING (group_id)) USING (customer_id)
