SELECT
    received_at::DATE AS arrival_day,
    count(*) AS n_rows,
    count(*) FILTER (account_clean IS NULL OR sku_clean IS NULL) AS n_missing_key,
    count(*) FILTER (received_at > ts_utc_corrected + INTERVAL 24 HOURS) AS n_late,
    count(ts_utc_corrected) / n_rows AS ts_share,
    count(usage_seconds) / n_rows AS usage_share,
    count(cost_clean) / n_rows AS cost_share,
    count(*) FILTER (regexp_full_match(region_clean, '[a-z]+-[a-z]+-\p{Nd}')) / n_rows AS region_share,
    least(ts_share, usage_share, cost_share) > 0.95 AND region_share > 0.8 AS shares_passed
FROM records
GROUP BY arrival_day
