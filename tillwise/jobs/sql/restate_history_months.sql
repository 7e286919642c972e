WITH both_ways AS (
    SELECT false AS is_after, customer_id, transaction_id, transaction_datetime, group_id, gross, paid, margin
    FROM history_rows
    UNION ALL
    SELECT true, customer_id, transaction_id, transaction_datetime, group_id, sum(sku_summ), sum(sku_summ_paid),
           sum(sku_summ_paid)::DECIMAL(38, 22) - sum(sku_purchase_price::DECIMAL(29, 13) * sku_amount)
    FROM merged_checks
    JOIN merged_transactions USING (transaction_id)
    JOIN cards USING (customer_card_id)
    JOIN product_matrix USING (sku_id)
    JOIN trade_points USING (transaction_store_id, sku_id)
    GROUP BY customer_id, transaction_id, transaction_datetime, group_id
), matched AS (
    SELECT coalesce(strftime(transaction_datetime, '%Y-%m'), 'undated') AS sales_month,
           bool_or(NOT is_after) AS was_there, bool_or(is_after) AS is_there,
           count(DISTINCT (transaction_datetime, gross, paid)) AS variants,
           sum(paid) FILTER (NOT is_after) AS old_paid, sum(paid) FILTER (is_after) AS new_paid,
           sum(margin) FILTER (NOT is_after) AS old_margin, sum(margin) FILTER (is_after) AS new_margin
    FROM both_ways
    GROUP BY sales_month, customer_id, transaction_id, group_id
)
SELECT sales_month, count(*) FILTER (NOT was_there) AS rows_added, count(*) FILTER (NOT is_there) AS rows_removed,
       count(*) FILTER (variants > 1) AS rows_changed, count(*) FILTER (is_there) AS row_count,
       sum(old_paid) AS paid_before, sum(new_paid) AS paid_after,
       sum(old_margin)::DOUBLE AS margin_before, sum(new_margin)::DOUBLE AS margin_after
FROM matched
GROUP BY sales_month
