WITH line_totals AS (
    SELECT transaction_id, count(*) AS line_count, sum(sku_summ) AS lines_summ,
           bool_or(sku_summ IS NULL OR sku_summ_paid IS NULL OR sku_discount IS NULL) AS incomplete,
           bool_or(sku_summ_paid + sku_discount <> sku_summ) AS unbalanced
    FROM checks
    GROUP BY transaction_id
)
SELECT transaction_id,
       CASE
           WHEN customer_card_id IS NULL THEN 'no_header'
           WHEN line_count IS NULL THEN 'no_lines'
           WHEN transaction_summ IS NULL OR incomplete THEN 'missing_amount'
           WHEN transaction_summ <> lines_summ THEN 'total_differs'
           WHEN unbalanced THEN 'line_unbalanced'
       END AS problem,
       transaction_summ, coalesce(line_count, 0) AS line_count, lines_summ
FROM card_transactions
FULL JOIN line_totals USING (transaction_id)
WHERE problem IS NOT NULL
