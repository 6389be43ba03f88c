SELECT row_order, resource_id_clean, usage_seconds, is_idle_resource
FROM records
