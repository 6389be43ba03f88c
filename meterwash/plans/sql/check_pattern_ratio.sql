SELECT
    column_name,
    count(*) AS n_rows,
    count(clean_value) AS n_filled,
    count(*) FILTER (regexp_full_match(raw_value, form)) AS n_raw_match,
    count(*) FILTER (regexp_full_match(clean_value, form)) AS n_clean_match,
    n_clean_match / n_rows AS match_share
FROM (
    SELECT 'region', '[a-z]+-[a-z]+-\p{Nd}', region, region_clean FROM kept
    UNION ALL
    SELECT 'account', 'ACCT-\p{Nd}+', account, account_clean FROM kept
    UNION ALL
    SELECT 'ticket_id', 'T-\p{Nd}+', ticket_id, ticket_id_clean FROM kept
    UNION ALL
    SELECT 'incident_id', 'INC-\p{Nd}+', incident_id, incident_id_clean FROM kept
) AS cells (column_name, form, raw_value, clean_value)
GROUP BY column_name
