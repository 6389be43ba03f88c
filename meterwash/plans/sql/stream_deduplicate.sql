SELECT row_order, account_clean, ts_utc, sku_clean, usage_seconds, cost_inr
FROM kept
