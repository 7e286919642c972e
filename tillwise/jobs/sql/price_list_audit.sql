WITH listed AS (
    SELECT transaction_store_id, sku_id, count(*) AS listings,
           count(DISTINCT (sku_purchase_price, sku_retail_price)) AS versions,
           bool_or(sku_purchase_price IS NULL OR sku_retail_price IS NULL) AS incomplete,
           bool_or(sku_retail_price < sku_purchase_price) AS loses_money
    FROM trade_points
    GROUP BY ALL
), sold AS (
    SELECT transaction_store_id, sku_id, count(*) AS sales, sum(sku_summ_paid) AS paid
    FROM checks
    JOIN card_transactions USING (transaction_id)
    GROUP BY ALL
)
SELECT transaction_store_id, sku_id,
       CASE
           WHEN listings IS NULL THEN 'unlisted'
           WHEN versions > 1 THEN 'conflicting'
           WHEN listings > 1 THEN 'repeated'
           WHEN incomplete THEN 'missing_price'
           WHEN loses_money THEN 'below_cost'
       END AS problem,
       coalesce(listings, 0) AS price_rows, coalesce(sales, 0) AS lines_sold, coalesce(paid, 0) AS summ_paid
FROM listed
FULL JOIN sold USING (transaction_store_id, sku_id)
WHERE problem IS NOT NULL
