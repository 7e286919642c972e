-- Every customer with their best-liked group within the limits and outside `banned`; null if there is none.
(churn_limit DOUBLE, share_limit DOUBLE, banned ARRAY<BIGINT> DEFAULT NULL)
RETURNS TABLE (customer_id BIGINT, group_id BIGINT, group_affinity_index DOUBLE)
RETURN
SELECT customer_id, best.group_id, best.group_affinity_index
FROM $database.customers
LEFT JOIN (
    SELECT customer_id, min(struct(-group_affinity_index AS liking, group_id, group_affinity_index)) AS best
    FROM $database.groups
    WHERE group_churn_rate <= churn_limit AND group_discount_share < share_limit
      AND array_contains(banned, group_id) IS NOT TRUE
    GROUP BY customer_id
) USING (customer_id)
