SELECT customer_id, transaction_id, transaction_datetime, group_id,
       cost::DOUBLE AS group_cost, gross AS group_summ, paid AS group_summ_paid
FROM history_rows
