SELECT customer_id, sku_name, discount_depth / 100 AS offer_discount_depth
FROM cross_sell_sku_share
JOIN customers_mart USING (customer_id)
JOIN reward_discount_limits USING (customer_id, group_id)
JOIN listed_margins USING (sku_id)
WHERE transaction_store_id = customer_primary_store
  AND round(150 * sku_margin::DOUBLE / nullif(sku_retail_price, 0)::DOUBLE, 11) >= offer_discount_depth
