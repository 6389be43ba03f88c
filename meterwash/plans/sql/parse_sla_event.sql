SELECT row_order, sla_event_clean
FROM records
