SELECT
    flag,
    count(*) FILTER (raised) AS n_true,
    count(*) FILTER (NOT raised) AS n_false,
    100 * n_true / count(*) AS pct_true
FROM (
    SELECT
        ts_utc IS NOT NULL AS ts_parsed, ts_parse_failed, usage_seconds IS NULL AS usage_null, is_idle_resource,
        duplicate_flag, anomaly_flag, resource_id_valid, cost_allocation_valid, sla_event_clean, large_skew
    FROM records
) UNPIVOT (raised FOR flag IN (COLUMNS(*)))
GROUP BY flag
