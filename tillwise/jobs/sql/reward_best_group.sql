WITH best AS (
    SELECT *
    FROM groups_mart
    WHERE group_id NOT IN (1, 2, 7) AND group_churn_rate <= 1500 AND group_discount_share < 99
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY group_affinity_index DESC, group_id) = 1
)
SELECT customer_id, group_id, group_affinity_index
FROM customers_mart
LEFT JOIN best USING (customer_id)
