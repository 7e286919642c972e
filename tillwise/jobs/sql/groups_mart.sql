WITH steadiness AS (
    SELECT customer_id, group_id, avg(deviation) AS mean_deviation FROM group_purchase_gaps GROUP BY ALL
), discounts AS (
    SELECT line.customer_id, line.group_id, count(*) AS matches,
           sum(paid)::DOUBLE / nullif(sum(gross), 0)::DOUBLE AS paid_share
    FROM priced_lines AS line
    JOIN history_rows USING (transaction_id)
    WHERE sku_discount > 0
    GROUP BY ALL
)
SELECT customer_id, group_id,
       group_purchase / receipts_meanwhile AS group_affinity_index,
       round(idle_days / group_frequency, 12) AS group_churn_rate,
       round(coalesce(mean_deviation, 1), 12) AS group_stability_rate,
       classic_margin AS group_margin,
       coalesce(matches, 0) / group_purchase AS group_discount_share,
       group_min_discount,
       paid_share AS group_average_discount
FROM pair_facts
LEFT JOIN steadiness USING (customer_id, group_id)
LEFT JOIN discounts USING (customer_id, group_id)
