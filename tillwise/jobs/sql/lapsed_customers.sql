-- Who has stayed away for over a year, with the number of their cards, transactions and lines.
WITH lapsed AS (
    SELECT customer_id, count(*) AS transactions_erased
    FROM visits
    GROUP BY customer_id
    HAVING max(transaction_datetime) < (SELECT now FROM analysis_time) - INTERVAL 365 DAY
)
SELECT customer_id,
       (SELECT count(*) FROM cards WHERE customer_id = lapsed.customer_id) AS cards_erased,
       transactions_erased,
       (SELECT count(*) FROM checks JOIN visits USING (transaction_id) WHERE customer_id = lapsed.customer_id)
           AS lines_erased
FROM lapsed
