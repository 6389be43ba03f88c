SELECT
    delivery_no, row_order, usage_id, account_clean, ts_utc, ts_utc_corrected, sku_clean, usage_seconds, cost_inr,
    coalesce(
        account_clean IS NOT NULL AND sku_clean IS NOT NULL
            AND abs(usage_seconds - avg(usage_seconds) OVER peers) > 3 * stddev_samp(usage_seconds) OVER peers,
        false
    ) AS anomaly_flag
FROM received
WINDOW peers AS (PARTITION BY account_clean, sku_clean)
QUALIFY row_number() OVER (PARTITION BY account_clean, ts_utc, sku_clean ORDER BY delivery_no, row_order) = 1
