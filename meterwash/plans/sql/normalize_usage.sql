SELECT row_order, usage_seconds, is_idle_resource
FROM records
