-- Values are rounded for ranking only, so that equal ones tie whatever their floating-point noise.
WITH measured AS (
    SELECT customer_id,
           avg(transaction_summ)::DOUBLE AS mean_check,
           epoch(max(transaction_datetime) - min(transaction_datetime))
               / (86400 * count(DISTINCT transaction_datetime)) AS frequency,
           epoch((SELECT now FROM analysis_time) - max(transaction_datetime)) / 86400 AS inactive
    FROM visits
    GROUP BY customer_id
), ranked AS (
    SELECT *,
           inactive / nullif(frequency, 0) AS churn,
           percent_rank() OVER (ORDER BY round(mean_check, 9) NULLS LAST) AS check_rank,
           percent_rank() OVER (ORDER BY frequency DESC NULLS FIRST) AS frequency_rank
    FROM measured
), levelled AS (
    SELECT *,
           (check_rank >= 0.65)::INTEGER + (check_rank >= 0.9)::INTEGER AS check_level,
           (frequency_rank >= 0.65)::INTEGER + (frequency_rank >= 0.9)::INTEGER AS frequency_level,
           if(churn >= 0, (round(churn, 12) >= 2)::INTEGER + (round(churn, 12) >= 5)::INTEGER, NULL) AS churn_level
    FROM ranked
), settled AS (
    SELECT customer_id, min(transaction_store_id) AS recent_store
    FROM customer_recent_stores
    GROUP BY customer_id
    HAVING count(DISTINCT transaction_store_id) = 1
)
SELECT customer_id,
       mean_check AS customer_average_check,
       ['Low', 'Medium', 'High'][check_level + 1] AS customer_average_check_segment,
       frequency AS customer_frequency,
       ['Rarely', 'Occasionally', 'Often'][frequency_level + 1] AS customer_frequency_segment,
       inactive AS customer_inactive_period,
       churn AS customer_churn_rate,
       ['Low', 'Medium', 'High'][churn_level + 1] AS customer_churn_segment,
       9 * check_level + 3 * frequency_level + churn_level + 1 AS customer_segment,
       coalesce(recent_store, transaction_store_id) AS customer_primary_store
FROM levelled
JOIN customer_store_share USING (customer_id)
LEFT JOIN settled USING (customer_id)
WHERE store_rank = 1
