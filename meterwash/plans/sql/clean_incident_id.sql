SELECT row_order, incident_id_clean
FROM records
