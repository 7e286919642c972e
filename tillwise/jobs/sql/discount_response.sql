WITH points AS (
    SELECT group_id, round(sku_discount::DOUBLE / sku_summ::DOUBLE, 14) AS x, ln(sku_amount::DOUBLE) AS y
    FROM checks
    JOIN product_matrix USING (sku_id)
    WHERE sku_amount > 0 AND sku_summ > 0 AND sku_discount BETWEEN 0 AND sku_summ
)
SELECT group_id, count(*) AS line_count,
       CASE WHEN count(DISTINCT x) = 1 THEN NULL WHEN count(DISTINCT y) = 1 THEN 0 ELSE regr_slope(y, x) END AS slope,
       avg(y) - slope * avg(x) AS intercept,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, regr_r2(y, x), NULL) AS r_squared
FROM points
GROUP BY group_id
