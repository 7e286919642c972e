-- Cross-selling offers: each product of `cross_sell_sku_share`, once for each of its prices in the customer's primary
-- store that can afford its discount, a fraction.
(group_count INT, churn_limit DOUBLE, stability_limit DOUBLE, sku_share_limit DOUBLE, margin_share DOUBLE)
RETURNS TABLE (customer_id BIGINT, sku_name STRING, offer_discount_depth DOUBLE)
RETURN
WITH wanted AS (
    SELECT customer_id, sku_id, customer_primary_store AS transaction_store_id, pmod(hash(customer_id), $salts) AS salt,
           $database.discount_depth(group_min_discount) / 100 AS depth
    FROM ($cross_sell_sku_share)
    JOIN $database.groups USING (customer_id, group_id)
    JOIN $database.customers USING (customer_id)
), listed AS (
    SELECT transaction_store_id, sku_id, sku_name, explode(sequence(0, $salts - 1)) AS salt,
           try_divide(double(sku_retail_price - sku_purchase_price), double(sku_retail_price)) AS relative_margin
    FROM ($store_picks)
    JOIN $database.trade_points USING (transaction_store_id, sku_id)
    JOIN $database.product_matrix USING (sku_id, group_id)
)
SELECT customer_id, sku_name, depth
FROM wanted
JOIN listed USING (transaction_store_id, sku_id, salt)
WHERE depth <= margin_share * relative_margin + abs(margin_share * relative_margin) * $noise
