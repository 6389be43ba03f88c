SELECT row_order, account_clean, sku_clean, usage_seconds, n_usage, mean_usage, std_usage
FROM records
