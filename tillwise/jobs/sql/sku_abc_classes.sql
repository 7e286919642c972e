WITH takings AS (
    SELECT transaction_store_id, sku_id, sum(sku_summ_paid) AS summ_paid
    FROM checks
    JOIN card_transactions USING (transaction_id)
    GROUP BY transaction_store_id, sku_id
    HAVING summ_paid > 0
), ranked AS (
    SELECT *, row_number() OVER best_first AS place, sum(summ_paid) OVER best_first - summ_paid AS above,
           sum(summ_paid) OVER (PARTITION BY transaction_store_id) AS total
    FROM takings
    WINDOW best_first AS (PARTITION BY transaction_store_id ORDER BY summ_paid DESC, sku_id)
)
SELECT transaction_store_id, sku_id, summ_paid, place::INTEGER AS sku_rank,
       above::DOUBLE / total::DOUBLE AS share_before,
       CASE WHEN above * 100 < total * 80 THEN 'A' WHEN above * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
