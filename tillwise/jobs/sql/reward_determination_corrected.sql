WITH best AS (
    SELECT customer_id, group_id, ceil(round(group_min_discount * 20, 12)) * 5 AS offer_discount_depth
    FROM groups_mart_corrected
    WHERE group_churn_rate <= 3
      AND group_discount_share < 0.7
      AND offer_discount_depth < round(group_margin * 30 / 100 / group_purchase, 12)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY group_affinity_index DESC, group_id) = 1
)
SELECT customer_id, group_id, offer_discount_depth
FROM customers_mart
LEFT JOIN best USING (customer_id)
