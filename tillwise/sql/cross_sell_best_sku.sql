-- Each customer with the `store_picks` of their primary store.
(group_count INT, churn_limit DOUBLE, stability_limit DOUBLE)
RETURNS TABLE (customer_id BIGINT, group_id BIGINT, sku_id BIGINT, sku_margin DECIMAL(38, 13))
RETURN
SELECT customer_id, group_id, sku_id, sku_margin
FROM $database.customers
-- The salt spreads the customers of a flagship store over many tasks.
JOIN (SELECT *, explode(sequence(0, $salts - 1)) AS salt FROM ($store_picks))
    ON transaction_store_id = customer_primary_store AND salt = pmod(hash(customer_id), $salts)
