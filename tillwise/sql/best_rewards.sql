-- The reward of each customer who gets one: the best-liked group within the limits whose margin pays for its discount.
(churn_limit DOUBLE, share_limit DOUBLE, margin_share DOUBLE)
RETURNS TABLE (customer_id BIGINT, group_id BIGINT, offer_discount_depth DOUBLE)
RETURN
SELECT customer_id, best.group_id, best.depth AS offer_discount_depth
FROM (
    SELECT customer_id, min(struct(-group_affinity_index AS liking, group_id, depth)) AS best
    FROM (
        SELECT *, $database.discount_depth(group_min_discount) AS depth,
               group_margin * margin_share / (purchase_count * 100) AS max_discount
        FROM $database.group_measures
        WHERE group_churn_rate <= churn_limit AND group_discount_share < share_limit
    )
    WHERE max_discount > depth + abs(depth) * $noise
    GROUP BY customer_id
)
