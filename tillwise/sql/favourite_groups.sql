-- The groups of the chain's `group_count` steady pairs of highest affinity; a group may come twice.
(group_count INT, churn_limit DOUBLE, stability_limit DOUBLE)
RETURNS TABLE (group_rank INT, group_id BIGINT)
RETURN
SELECT group_rank, group_id
FROM (
    SELECT group_id, row_number() OVER (ORDER BY group_affinity_index DESC, customer_id, group_id) AS group_rank
    FROM $database.groups
    WHERE group_churn_rate <= churn_limit AND group_stability_rate < stability_limit
)
WHERE group_rank <= group_count
