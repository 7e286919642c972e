SELECT file_name, own_key AS sku_id, field['sku_name'] AS sku_name, parent_key AS group_id
FROM well_formed_files
WHERE table_name = 'product_matrix' AND field_delimiter <> chr(9)
