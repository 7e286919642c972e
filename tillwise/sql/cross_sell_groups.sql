-- Every customer with the same `favourite_groups`.
(group_count INT, churn_limit DOUBLE, stability_limit DOUBLE)
RETURNS TABLE (customer_id BIGINT, group_rank INT, group_id BIGINT)
RETURN
WITH chosen AS (
    SELECT collect_list(struct(group_rank, group_id)) AS favourites FROM ($favourite_groups)
)
SELECT customer_id, inline(favourites)
FROM (SELECT customer_id, (SELECT favourites FROM chosen) AS favourites FROM $database.customers)
