WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY sku_id) AS baskets
    FROM (SELECT DISTINCT transaction_id, sku_id FROM checks WHERE sku_amount > 0)
)
SELECT one.sku_id, other.sku_id AS other_sku_id, count(*) AS basket_count,
       count(*) / one.baskets AS confidence,
       count(*) / one.baskets / (other.baskets / (SELECT count(DISTINCT transaction_id) FROM items)) AS lift
FROM items AS one
JOIN items AS other ON one.transaction_id = other.transaction_id AND one.sku_id <> other.sku_id
GROUP BY one.sku_id, other.sku_id, one.baskets, other.baskets
HAVING count(*) >= 5
