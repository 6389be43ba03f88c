SELECT
    account_clean,
    row_number() OVER (PARTITION BY account_clean ORDER BY cost_inr DESC NULLS LAST, row_order)::INT AS spike_rank,
    row_order, sku_clean, ts_utc_corrected, usage_seconds, mean_usage, usage_zscore, cost_inr,
    count(*) OVER (PARTITION BY account_clean) AS n_anomalies
FROM kept
WHERE anomaly_flag
QUALIFY spike_rank <= 3
