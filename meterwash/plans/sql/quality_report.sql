SELECT
    check_name,
    observed,
    CASE WHEN check_name LIKE '%_present' THEN 0.95 WHEN check_name = 'region_slug' THEN 0.8 ELSE 0 END::DOUBLE
        AS threshold,
    coalesce(if(threshold = 0, observed = 0, observed > threshold), false) AS passed
FROM (
    SELECT
        count(ts_utc_corrected) / nullif(count(*), 0) AS ts_present,
        count(usage_seconds) / nullif(count(*), 0) AS usage_present,
        count(cost_clean) / nullif(count(*), 0) AS cost_present,
        count(*) FILTER (regexp_full_match(region_clean, '[a-z]+-[a-z]+-\p{Nd}')) / nullif(count(*), 0) AS region_slug,
        count(*) - count(account_clean) AS account_not_null,
        count(*) - count(sku_clean) AS sku_not_null,
        count(*) - count(sla_event_clean) AS sla_boolean,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE row_order FROM clean)) AS unique_rows,
        count(*) FILTER (regexp_matches(ticket_text_masked, '@|\p{Nd}{10}')) AS no_pii,
        count(*) FILTER (regexp_matches(replace(ticket_text_masked, '***@***.***', ' '), '@|\p{Nd}{10}'))
            AS no_pii_outside_masks
    FROM clean
) UNPIVOT INCLUDE NULLS (observed FOR check_name IN (COLUMNS(*)))
