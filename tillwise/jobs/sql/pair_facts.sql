-- What both readings of the group measures need to know about a dated customer and group pair.
WITH totals AS (
    SELECT customer_id, group_id,
           count(*) AS purchase_count,
           sum(margin)::DOUBLE / count(margin) * count(DISTINCT paid) AS classic_margin,
           sum(margin)::DOUBLE AS earned_margin,
           count(*) FILTER (discounted) AS discounted_rows,
           (sum(paid) FILTER (discounted))::DOUBLE / nullif(sum(gross) FILTER (discounted), 0)::DOUBLE AS own_paid_share
    FROM history_rows
    GROUP BY customer_id, group_id
), receipts AS (
    SELECT DISTINCT customer_id, transaction_id, transaction_datetime FROM history_rows
), meanwhile AS (
    SELECT customer_id, group_id, count(*) AS receipts_meanwhile
    FROM periods_mart
    JOIN receipts USING (customer_id)
    WHERE transaction_datetime BETWEEN first_group_purchase_date AND last_group_purchase_date
    GROUP BY customer_id, group_id
)
SELECT *, epoch((SELECT now FROM analysis_time) - last_group_purchase_date) / 86400 AS idle_days
FROM periods_mart
JOIN totals USING (customer_id, group_id)
JOIN meanwhile USING (customer_id, group_id)
