SELECT
    resource_id_clean,
    count(usage_seconds) AS n_measured,
    count(*) FILTER (is_idle_resource) AS n_idle,
    n_measured = n_idle AS always_idle,
    coalesce(sum(cost_inr) FILTER (is_idle_resource), 0)::DECIMAL(28, 2) AS idle_inr,
    max(ts_utc_corrected) FILTER (usage_seconds >= 300) AS last_active_ts
FROM clean
WHERE resource_id_clean IS NOT NULL AND resource_id_valid
GROUP BY resource_id_clean
HAVING n_idle > 0
