WITH held AS (
    SELECT customer_id, list(customer_card_id ORDER BY customer_card_id) AS card_ids FROM cards GROUP BY customer_id
), favourites AS (
    SELECT customer_id, list(group_id ORDER BY group_affinity_index DESC, group_id)[1:3] AS top_group_ids
    FROM groups_mart
    GROUP BY customer_id
)
SELECT customer_id, coalesce(card_ids, []) AS card_ids, customer_segment, customer_primary_store,
       coalesce(top_group_ids, []) AS top_group_ids, group_id AS reward_group_id, offer_discount_depth
FROM personal_data
LEFT JOIN held USING (customer_id)
LEFT JOIN favourites USING (customer_id)
LEFT JOIN customers_mart USING (customer_id)
LEFT JOIN reward_determination USING (customer_id)
