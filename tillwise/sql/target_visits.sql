-- The visits asked of each customer: their usual number in a period as long as the campaign, and the added ones.
(first_day DATE, last_day DATE, added_visits INT)
RETURNS TABLE (customer_id BIGINT, start_date DATE, end_date DATE, required_transactions_count BIGINT)
RETURN
SELECT customer_id, first_day AS start_date, last_day AS end_date,
       bigint(round(try_divide(datediff(last_day, first_day), customer_frequency) * (1 + $noise))) + added_visits
           AS required_transactions_count
FROM $database.customers
