-- The dates of the first and the last transaction, which bound any campaign's base period.
()
RETURNS TABLE (first_date DATE, last_date DATE)
RETURN
SELECT date(min(transaction_datetime)) AS first_date, date(max(transaction_datetime)) AS last_date
FROM $database.card_transactions
