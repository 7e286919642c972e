WITH best AS (
    SELECT customer_id, group_id, ceil(round(group_min_discount * 20, 12)) * 5 AS offer_discount_depth
    FROM groups_mart_corrected
    WHERE group_churn_rate <= 1500
      AND group_discount_share < 0.99
      AND offer_discount_depth < round(group_margin * 15 / 100 / group_purchase, 12)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY group_affinity_index DESC, group_id) = 1
)
SELECT target_visits.*, group_name, offer_discount_depth
FROM target_visits
LEFT JOIN best USING (customer_id)
LEFT JOIN sku_group USING (group_id)
