-- Offers that raise the average check: the targets of `target_check` with the rewards of `reward_determination`.
(
    method INT, period STRING, transactions INT, coefficient DOUBLE,
    churn_limit DOUBLE, share_limit DOUBLE, margin_share DOUBLE
)
RETURNS TABLE (customer_id BIGINT, required_check_measure DOUBLE, group_name STRING, offer_discount_depth DOUBLE)
RETURN
SELECT customer_id, required_check_measure, group_name, offer_discount_depth
FROM ($target_check)
LEFT JOIN (SELECT * FROM ($best_rewards) JOIN $database.sku_group USING (group_id)) USING (customer_id)
