SELECT
    row_order,
    account_clean,
    sku_clean,
    usage_seconds,
    (usage_seconds - mean_usage) / if(std_usage = 0, 1, std_usage) AS usage_zscore,
    coalesce(abs(usage_zscore) > 3, false) AS anomaly_flag
FROM received LEFT JOIN baseline USING (account_clean, sku_clean)
WHERE delivery_no > 0
