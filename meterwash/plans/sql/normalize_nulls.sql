SELECT
    row_order,
    CASE WHEN t_account NOT IN ('N/A', 'na', 'NA') THEN t_account END AS account,
    CASE WHEN t_ts NOT IN ('N/A', 'na') THEN t_ts END AS ts,
    t_sku AS sku,
    CASE WHEN t_cost NOT IN ('N/A', 'na') THEN t_cost END AS cost,
    CASE WHEN t_currency NOT IN ('N/A', 'na', 'NA') THEN t_currency ELSE 'UNKNOWN' END AS currency,
    CASE WHEN t_region NOT IN ('N/A', 'na') THEN t_region END AS region,
    CASE WHEN t_tag_owner NOT IN ('N/A', 'na', 'NA') THEN t_tag_owner ELSE 'UNTAGGED' END AS tag_owner,
    CASE WHEN t_tag_env NOT IN ('N/A', 'na', 'NA') THEN t_tag_env ELSE 'UNTAGGED' END AS tag_env,
    CASE WHEN t_resource_id NOT IN ('N/A', 'na', 'NA') THEN t_resource_id END AS resource_id,
    CASE WHEN t_ticket_id NOT IN ('N/A', 'na', 'NA') THEN t_ticket_id END AS ticket_id,
    CASE WHEN t_incident_id NOT IN ('N/A', 'na', 'NA') THEN t_incident_id END AS incident_id,
    CASE WHEN t_price_version NOT IN ('N/A', 'na') THEN t_price_version ELSE 'UNKNOWN' END AS price_version,
    CASE WHEN t_fx_rate NOT IN ('N/A', 'na', 'NA') THEN t_fx_rate END AS fx_rate,
    CASE WHEN t_pricing_type NOT IN ('N/A', 'na') THEN t_pricing_type ELSE 'UNKNOWN' END AS pricing_type,
    CASE WHEN t_department NOT IN ('N/A', 'na', 'unknown', 'UNKNOWN') THEN t_department ELSE 'UNALLOCATED' END
        AS department,
    CASE WHEN t_project NOT IN ('N/A', 'na', 'unknown', 'UNKNOWN') THEN t_project ELSE 'UNALLOCATED' END AS project
FROM records
