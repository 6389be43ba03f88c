SELECT row_order, resource_id_clean, resource_id_valid
FROM records
