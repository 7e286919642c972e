SELECT customer_id, group_id, pick.sku_id,
       count(*) FILTER (checks.sku_id = pick.sku_id) AS sku_lines,
       count(*) AS all_lines,
       (sku_lines // all_lines * 100)::INTEGER AS sku_share
FROM cross_sell_best_sku AS pick
JOIN history_rows USING (customer_id, group_id)
JOIN checks USING (transaction_id)
GROUP BY customer_id, group_id, pick.sku_id
HAVING sku_lines > 0 AND sku_share < 150
