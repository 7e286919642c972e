WITH reachable AS (
    SELECT *,
           CASE
               WHEN regexp_full_match(customer_primary_email, (SELECT pattern FROM spelling_rules WHERE rule = 'email'))
                   THEN 'email'
               WHEN regexp_full_match(customer_primary_phone, (SELECT pattern FROM spelling_rules WHERE rule = 'phone'))
                   AND customer_primary_phone <> '+70000000000' THEN 'sms'
               ELSE 'till'
           END AS channel
    FROM personal_data
)
SELECT customer_id, channel,
       CASE channel WHEN 'email' THEN customer_primary_email WHEN 'sms' THEN customer_primary_phone END AS contact,
       customer_name, customer_primary_store, required_transactions_count, group_name, offer_discount_depth
FROM offers_visit_frequency
JOIN reachable USING (customer_id)
JOIN customers_mart USING (customer_id)
WHERE required_transactions_count IS NOT NULL AND offer_discount_depth IS NOT NULL
