SELECT customer_id, DATE '2022-09-01' AS start_date, DATE '2022-09-30' AS end_date,
       round(round(29 / nullif(customer_frequency, 0), 10))::BIGINT + 3 AS required_transactions_count
FROM customers_mart
