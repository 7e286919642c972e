SELECT customer_id, group_id, purchase_count,
       classic_margin * 30 / 100 / purchase_count AS max_discount,
       ceil(round(group_min_discount * 20, 12)) * 5 AS discount_depth
FROM pair_facts
