WITH liked AS (
    SELECT customer_id, group_id, group_purchase, ceil(round(group_min_discount * 20, 12)) * 5 AS offer_discount_depth
    FROM groups_mart_corrected
    WHERE group_churn_rate <= 1500 AND group_stability_rate < 1
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY group_affinity_index DESC, group_id) <= 3
), picks AS (
    SELECT *
    FROM liked
    JOIN customers_mart USING (customer_id)
    JOIN listed_margins USING (group_id)
    WHERE transaction_store_id = customer_primary_store
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, group_id ORDER BY sku_margin DESC, sku_id DESC, sku_retail_price DESC
    ) = 1
)
SELECT customer_id, group_id, sku_id, sku_name,
       100 * count(DISTINCT transaction_id) / group_purchase AS sku_share, offer_discount_depth
FROM picks
JOIN history_rows USING (customer_id, group_id)
JOIN checks USING (transaction_id, sku_id)
WHERE round(150 * sku_margin::DOUBLE / nullif(sku_retail_price, 0)::DOUBLE, 11) >= offer_discount_depth
GROUP BY customer_id, group_id, sku_id, sku_name, group_purchase, offer_discount_depth
HAVING sku_share < 150
