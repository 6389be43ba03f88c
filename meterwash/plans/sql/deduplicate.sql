SELECT
    row_order, usage_id, account_clean, ts_utc, sku_clean, usage_seconds, cost_clean,
    count(*) OVER (PARTITION BY first_row_order) AS n_copies
FROM records
QUALIFY NOT duplicate_flag
