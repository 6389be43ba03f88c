SELECT row_order, resource_id, resource_id_valid
FROM records
