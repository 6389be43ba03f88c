(
    SELECT 'sku' AS column_name, min(row_order) AS first_row_order, sku AS raw_value, sku_clean AS clean_value
    FROM records GROUP BY sku, sku_clean ORDER BY 2 LIMIT 20
)
UNION ALL
(
    SELECT 'incident_id', min(row_order), incident_id, incident_id_clean
    FROM records GROUP BY incident_id, incident_id_clean ORDER BY 2 LIMIT 15
)
