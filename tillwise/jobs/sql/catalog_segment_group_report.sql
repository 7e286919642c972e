WITH members AS (
    SELECT customer_id, coalesce(customer_segment, 0) AS customer_segment,
           count(*) OVER (PARTITION BY customer_segment) AS segment_size
    FROM customers_mart
), purchases AS (
    SELECT customer_id, group_id, count(*) AS transactions, sum(group_summ_paid) AS paid
    FROM purchase_history_mart
    GROUP BY customer_id, group_id
)
SELECT customer_segment, group_id,
       count(*) AS customer_count,
       count(*) / max(segment_size) AS customer_share,
       sum(transactions)::BIGINT AS transaction_count,
       sum(paid) AS summ_paid,
       avg(group_frequency) AS mean_frequency,
       avg(group_affinity_index) AS mean_affinity
FROM groups_mart
JOIN members USING (customer_id)
JOIN purchases USING (customer_id, group_id)
JOIN periods_mart USING (customer_id, group_id)
GROUP BY customer_segment, group_id
