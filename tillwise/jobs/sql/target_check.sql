WITH base_period AS (
    SELECT greatest(DATE '2021-02-05', first_date) AS opens,
           if(first_date > DATE '2021-02-05', DATE '2022-04-21', least(DATE '2022-04-21', last_date)) AS closes
    FROM transaction_date_bounds
)
SELECT customer_id, avg(transaction_summ)::DOUBLE * 1.5 AS required_check_measure
FROM visits
JOIN base_period ON transaction_datetime BETWEEN opens AND closes
GROUP BY customer_id
