WITH winners AS (
    SELECT own_key AS customer_id, field['customer_name'] AS customer_name,
           field['customer_surname'] AS customer_surname,
           field['customer_primary_email'] AS customer_primary_email,
           field['customer_primary_phone'] AS customer_primary_phone
    FROM delivered_records
    WHERE table_name = 'personal_data' AND NOT null_id AND NOT bad_text
    QUALIFY line_id = max(line_id) OVER (PARTITION BY own_key)
), changed AS (
    SELECT * FROM winners EXCEPT SELECT * FROM personal_data
)
SELECT *, if(customer_id IN (SELECT customer_id FROM personal_data), 'updated', 'inserted') AS change_kind
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM personal_data ANTI JOIN changed USING (customer_id)
