SELECT customer_id, transaction_id, transaction_datetime, transaction_summ, offer_discount_depth
FROM stream_current_transactions
JOIN cards USING (customer_card_id)
JOIN offers_average_check USING (customer_id)
WHERE offer_discount_depth IS NOT NULL
  AND transaction_datetime IS NOT NULL
  AND round(transaction_summ::DOUBLE - required_check_measure, 9) >= 0
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY transaction_datetime, transaction_id) = 1
