SELECT min(transaction_datetime)::DATE AS first_date, max(transaction_datetime)::DATE AS last_date
FROM card_transactions
