SELECT
    row_order,
    usage_id,
    concat_ws(
        ',',
        CASE WHEN account_clean IS NULL THEN 'account_not_null' END,
        CASE WHEN cost_clean IS NULL THEN 'cost_present' END,
        CASE WHEN regexp_matches(replace(ticket_text_masked, '***@***.***', ' '), '@|\p{Nd}{10}')
            THEN 'no_pii_outside_masks' END,
        CASE WHEN NOT regexp_full_match(coalesce(region_clean, ''), '[a-z]+-[a-z]+-\p{Nd}') THEN 'region_slug' END,
        CASE WHEN sku_clean IS NULL THEN 'sku_not_null' END,
        CASE WHEN ts_utc_corrected IS NULL THEN 'ts_present' END,
        CASE WHEN usage_seconds IS NULL THEN 'usage_present' END
    ) AS reasons,
    len(string_split(reasons, ','))::INT AS n_reasons
FROM clean
WHERE reasons <> ''
