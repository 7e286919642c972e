-- The feed's last word on each transaction.
SELECT *
FROM transaction_feed
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY revision DESC, message_id DESC) = 1
