WITH dated AS (
    SELECT *, date_trunc('month', min(transaction_datetime) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM visits
    WHERE transaction_datetime IS NOT NULL
), sizes AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY cohort_month
)
SELECT cohort_month,
       date_diff('month', cohort_month, transaction_datetime)::INTEGER AS month_offset,
       count(DISTINCT customer_id) AS active_customers,
       active_customers / cohort_size AS retention,
       coalesce(sum(transaction_summ), 0) AS revenue
FROM dated
JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month_offset, cohort_size
