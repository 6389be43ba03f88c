SELECT
    row_order, usage_id, account_clean, ts_utc_corrected, service, sku_clean, usage_seconds, cost_clean, cost_inr,
    currency_clean, fx_rate_clean, region_clean, free_tier_clean, tag_owner_clean, tag_env_clean,
    resource_id_clean, resource_id_valid, ticket_id_clean, ticket_text_masked, incident_id_clean,
    price_version_clean, pricing_type_clean, department_clean, project_clean, sla_event_clean,
    log_skew_seconds_clean, purchase_type, cost_allocation_valid, is_idle_resource, ts_utc, ts_parse_failed
FROM records
