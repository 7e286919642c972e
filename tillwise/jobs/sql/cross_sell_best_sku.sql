WITH in_own_store AS (
    SELECT customer_id, group_id, max(sku_margin) AS sku_margin
    FROM cross_sell_groups
    JOIN customers_mart USING (customer_id)
    JOIN listed_margins USING (group_id)
    WHERE transaction_store_id = customer_primary_store
    GROUP BY ALL
)
SELECT customer_id, group_id, max(sku_id) AS sku_id, sku_margin
FROM in_own_store
JOIN listed_margins USING (group_id, sku_margin)
GROUP BY ALL
