-- `coefficient` times each customer's mean check: by method 1 in a period such as '05.02.2021 21.04.2022', which ends
-- as its last day begins, and by method 2 among that many of the chain's latest transactions.
(method INT, period STRING, transactions INT, coefficient DOUBLE)
RETURNS TABLE (customer_id BIGINT, required_check_measure DOUBLE)
RETURN
WITH bounds AS (
    SELECT *, try_to_date(split_part(trim(period), ' ', 1), 'd.M.yyyy') AS first_day,
           try_to_date(regexp_extract(period, '^ *[^ ]+ +([^ ]+) *$$'), 'd.M.yyyy') AS last_day
    FROM ($transaction_date_bounds)
), period_end AS (
    -- Only the first adjustment that fits applies, and an adjusted period is not checked for its order.
    SELECT CASE
        WHEN method IS DISTINCT FROM 1 THEN raise_error('unknown method: use 1 for a period or 2 for a count')
        WHEN first_day IS NULL OR last_day IS NULL THEN raise_error('a period is two dates like 05.02.2021 21.04.2022')
        WHEN first_day < first_date THEN last_day
        WHEN last_day > last_date THEN last_date
        WHEN first_day >= last_day THEN raise_error('the period must start before it ends; got ' || period)
        ELSE last_day
    END AS day
    FROM bounds
), latest_hours AS (
    -- Counts per hour narrow the latest transactions down before any are put in order.
    SELECT hour
    FROM (
        SELECT hour, sum(receipts) OVER (ORDER BY hour DESC NULLS FIRST) - receipts AS later_receipts
        FROM (
            SELECT left(string(transaction_datetime), 13) AS hour, count(*) AS receipts
            FROM $database.card_transactions
            GROUP BY 1
        )
    )
    WHERE later_receipts < transactions
), base AS (
    SELECT customer_card_id, transaction_summ
    FROM $database.card_transactions
    WHERE method IS DISTINCT FROM 2
      AND transaction_datetime >= (SELECT CAST(first_day AS TIMESTAMP_NTZ) FROM bounds)
      AND transaction_datetime <= (SELECT CAST(day AS TIMESTAMP_NTZ) FROM period_end)
    UNION ALL
    SELECT customer_card_id, transaction_summ
    FROM (
        SELECT *, row_number() OVER (ORDER BY transaction_datetime DESC NULLS FIRST, transaction_id DESC) AS place
        FROM $database.card_transactions
        SEMI JOIN latest_hours ON left(string(transaction_datetime), 13) <=> hour
    )
    WHERE method = 2 AND place <= transactions
)
SELECT customer_id, coefficient * mean_check AS required_check_measure
FROM (
    -- Receipts are summed per card before they meet their holder, so the house card is no hot key.
    SELECT customer_id, double(try_divide(CAST(sum(total) AS DECIMAL(32, 13)), sum(receipts))) AS mean_check
    FROM (
        SELECT customer_card_id, sum(transaction_summ) AS total, count(transaction_summ) AS receipts
        FROM base
        GROUP BY 1
    )
    JOIN $database.counted_cards USING (customer_card_id)
    GROUP BY customer_id
)
