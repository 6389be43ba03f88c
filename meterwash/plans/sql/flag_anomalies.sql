SELECT row_order, usage_seconds, usage_zscore, anomaly_flag
FROM records
