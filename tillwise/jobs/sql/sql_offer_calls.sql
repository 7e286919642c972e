WITH ten_favourites AS (
    SELECT group_id
    FROM groups_mart
    WHERE group_churn_rate <= 1500 AND group_stability_rate < 1
    ORDER BY group_affinity_index DESC, customer_id, group_id
    LIMIT 10
), best_margins AS (
    SELECT customer_id, customer_primary_store, group_id, max(sku_margin) AS sku_margin
    FROM customers_mart
    JOIN listed_margins ON transaction_store_id = customer_primary_store
    SEMI JOIN ten_favourites USING (group_id)
    GROUP BY ALL
), picks AS (
    SELECT customer_id, customer_primary_store AS store, group_id, max(sku_id) AS sku_id
    FROM best_margins
    JOIN listed_margins USING (group_id, sku_margin)
    GROUP BY ALL
), frugal_cross_sell AS (
    SELECT customer_id, sku_name, discount_depth / 100 AS depth
    FROM picks
    SEMI JOIN (SELECT * FROM history_rows JOIN checks USING (transaction_id)) USING (customer_id, group_id, sku_id)
    JOIN reward_discount_limits USING (customer_id, group_id)
    JOIN listed_margins USING (sku_id)
    WHERE transaction_store_id = store
      AND round(0.5 * sku_margin::DOUBLE / nullif(sku_retail_price, 0)::DOUBLE, 11) >= depth
), strict_rewards AS (
    SELECT * FROM target_visits LEFT JOIN (SELECT * FROM chosen_rewards WHERE rules = 'strict') USING (customer_id)
)
SELECT 'reward' AS call_name, customer_id, group_id, NULL::DOUBLE AS target_value, NULL::VARCHAR AS item_name,
       offer_discount_depth
FROM reward_determination
UNION ALL
SELECT 'reward_2', customer_id, group_id, NULL, NULL, offer_discount_depth FROM strict_rewards
UNION ALL
SELECT 'check_by_period', customer_id, NULL, required_check_measure, group_name, offer_discount_depth
FROM offers_average_check
UNION ALL
SELECT 'check_by_count', customer_id, NULL, required_check_measure, group_name, offer_discount_depth
FROM offers_average_check_by_count
UNION ALL
SELECT 'visits', customer_id, NULL, required_transactions_count, group_name, offer_discount_depth
FROM offers_visit_frequency
UNION ALL
SELECT 'visits_2', customer_id, NULL, required_transactions_count, group_name, offer_discount_depth FROM strict_rewards
UNION ALL
SELECT 'cross_sell', customer_id, NULL, NULL, sku_name, offer_discount_depth FROM offers_cross_sell
UNION ALL
SELECT 'cross_sell_2', customer_id, NULL, NULL, sku_name, depth FROM frugal_cross_sell
