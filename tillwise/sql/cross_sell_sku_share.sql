-- The picks of `cross_sell_best_sku` that occur on the customer's receipts for the group, with a share below the
-- limit. The share is taken over all lines of those receipts and rounded down to 0 or 100.
(group_count INT, churn_limit DOUBLE, stability_limit DOUBLE, sku_share_limit DOUBLE)
RETURNS TABLE (customer_id BIGINT, group_id BIGINT, sku_id BIGINT, sku_lines BIGINT, all_lines BIGINT, sku_share INT)
RETURN
WITH receipts AS (
    SELECT customer_id, group_id, transaction_id
    FROM $database.purchase_history
    SEMI JOIN ($favourite_groups) USING (group_id)
), sizes AS (
    -- Lines are counted per receipt, and receipts summed per customer, before either is joined.
    SELECT customer_id, group_id, sum(lines) AS all_lines
    FROM receipts
    JOIN (SELECT transaction_id, count(*) AS lines FROM $database.checks GROUP BY 1) USING (transaction_id)
    GROUP BY 1, 2
), picked_lines AS (
    SELECT transaction_id, sku_id, count(*) AS lines
    FROM $database.checks
    SEMI JOIN (SELECT DISTINCT sku_id FROM ($store_picks)) USING (sku_id)
    GROUP BY 1, 2
), bought AS (
    SELECT customer_id, group_id, sku_id, sum(lines) AS sku_lines
    FROM receipts
    JOIN picked_lines USING (transaction_id)
    GROUP BY 1, 2, 3
)
SELECT customer_id, group_id, sku_id, sku_lines, all_lines, sku_share
FROM (SELECT *, IF(sku_lines = all_lines, 100, 0) AS sku_share FROM bought JOIN sizes USING (customer_id, group_id))
JOIN ($cross_sell_best_sku) USING (customer_id, group_id, sku_id)
WHERE sku_share < sku_share_limit
