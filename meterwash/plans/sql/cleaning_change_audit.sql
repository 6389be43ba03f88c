SELECT
    column_name,
    count(*) FILTER (raw_value = clean_value) AS n_same,
    count(*) FILTER (raw_value <> clean_value) AS n_changed,
    count(raw_value) FILTER (clean_value IS NULL) AS n_emptied,
    count(clean_value) FILTER (raw_value IS NULL) AS n_labelled,
    count(*) FILTER (raw_value IS NULL AND clean_value IS NULL) AS n_both_null
FROM kept UNPIVOT INCLUDE NULLS ((raw_value, clean_value) FOR column_name IN (
    (account, account_clean) AS account,
    (sku, sku_clean) AS sku,
    (currency, currency_clean) AS currency,
    (region, region_clean) AS region,
    (tag_owner, tag_owner_clean) AS tag_owner,
    (tag_env, tag_env_clean) AS tag_env,
    (resource_id, resource_id_clean) AS resource_id,
    (ticket_id, ticket_id_clean) AS ticket_id,
    (incident_id, incident_id_clean) AS incident_id,
    (price_version, price_version_clean) AS price_version,
    (pricing_type, pricing_type_clean) AS pricing_type,
    (department, department_clean) AS department,
    (project, project_clean) AS project,
    (free_tier_flag, free_tier_clean) AS free_tier_flag,
    (ticket_text, ticket_text_masked) AS ticket_text
))
GROUP BY column_name
