WITH pairs AS (
    SELECT *, group_frequency * group_purchase / purchase_count AS frequency FROM pair_facts
), steadiness AS (
    SELECT customer_id, group_id, avg(abs(gap_days - frequency) / frequency) AS mean_deviation
    FROM group_purchase_gaps
    JOIN pairs USING (customer_id, group_id)
    GROUP BY ALL
)
SELECT customer_id, group_id,
       purchase_count AS group_purchase,
       frequency AS group_frequency,
       purchase_count / receipts_meanwhile AS group_affinity_index,
       round(idle_days / frequency, 12) AS group_churn_rate,
       round(coalesce(mean_deviation, 1), 12) AS group_stability_rate,
       earned_margin AS group_margin,
       discounted_rows / purchase_count AS group_discount_share,
       group_min_discount,
       own_paid_share AS group_average_discount
FROM pairs
LEFT JOIN steadiness USING (customer_id, group_id)
