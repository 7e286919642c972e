WITH spend AS (
    SELECT customer_id, count(*) AS receipts, sum(transaction_summ) AS spent FROM visits GROUP BY customer_id
), segments AS (
    SELECT coalesce(customer_segment, 0) AS customer_segment, count(*) AS customer_count,
           sum(receipts)::BIGINT AS transaction_count, coalesce(sum(spent), 0) AS revenue,
           count(group_id) AS rewarded_count
    FROM customers_mart
    JOIN spend USING (customer_id)
    JOIN reward_determination USING (customer_id)
    GROUP BY 1
)
SELECT customer_segment, customer_count, transaction_count, revenue,
       revenue::DOUBLE / nullif(sum(revenue) OVER (), 0)::DOUBLE AS revenue_share, rewarded_count
FROM segments
