SELECT * EXCLUDE (line_id)
FROM delivered_checks
SEMI JOIN product_matrix USING (sku_id)
WHERE transaction_id IS NOT NULL
