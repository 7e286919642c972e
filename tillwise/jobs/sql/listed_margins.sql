-- The price rows that have a margin, with their product.
SELECT *, (sku_retail_price - sku_purchase_price)::DECIMAL(38, 13) AS sku_margin
FROM trade_points
JOIN product_matrix USING (sku_id)
WHERE sku_margin IS NOT NULL
