-- The most discount that `margin_share` percent of a customer's margin per purchase of a group can pay for.
(customer BIGINT, product_group BIGINT, margin_share DOUBLE)
RETURNS DOUBLE
RETURN margin_share * (
    SELECT max(group_margin / (purchase_count * 100))
    FROM $database.group_measures
    WHERE customer_id = customer AND group_id = product_group
)
