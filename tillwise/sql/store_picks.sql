-- Per store and favourite group, the best margin there and the group's greatest product that has it in any store.
(group_count INT, churn_limit DOUBLE, stability_limit DOUBLE)
RETURNS TABLE (transaction_store_id BIGINT, group_id BIGINT, sku_id BIGINT, sku_margin DECIMAL(38, 13))
RETURN
SELECT transaction_store_id, group_id, max_by(holder, margin) AS sku_id, max(margin) AS sku_margin
FROM (
    SELECT *, max(sku_id) OVER (PARTITION BY group_id, margin) AS holder
    FROM (
        SELECT transaction_store_id, group_id, sku_retail_price - sku_purchase_price AS margin, max(sku_id) AS sku_id
        FROM $database.trade_points
        JOIN $database.product_matrix USING (sku_id)
        SEMI JOIN ($favourite_groups) USING (group_id)
        WHERE sku_retail_price - sku_purchase_price IS NOT NULL
        GROUP BY 1, 2, 3
    )
)
GROUP BY 1, 2
