SELECT
    account_clean,
    ts_utc_corrected::DATE AS usage_day,
    count(*) AS n_rows,
    try_cast(coalesce(sum(usage_seconds), 0) AS BIGINT) AS seconds_total,
    coalesce(sum(cost_inr), 0)::DECIMAL(28, 2) AS inr_total
FROM clean
WHERE ts_utc_corrected IS NOT NULL
GROUP BY ALL
