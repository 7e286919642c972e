WITH favourites AS (
    SELECT list(group_id ORDER BY group_affinity_index DESC, customer_id, group_id)[1:3] AS group_ids
    FROM groups_mart
    WHERE group_churn_rate <= 1500 AND group_stability_rate < 1
)
SELECT customer_id, generate_subscripts(group_ids, 1)::INTEGER AS group_rank, unnest(group_ids) AS group_id
FROM (SELECT customer_id, (SELECT group_ids FROM favourites) AS group_ids FROM customers_mart)
