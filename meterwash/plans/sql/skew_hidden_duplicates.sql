SELECT
    row_order,
    first(row_order) OVER same_use AS first_row_order,
    account_clean,
    sku_clean,
    ts_utc_corrected,
    cost_inr,
    usage_seconds IS NOT DISTINCT FROM first(usage_seconds) OVER same_use
        AND cost_clean IS NOT DISTINCT FROM first(cost_clean) OVER same_use
        AND currency_clean = first(currency_clean) OVER same_use AS same_amounts
FROM clean
WHERE account_clean IS NOT NULL AND sku_clean IS NOT NULL AND ts_utc_corrected IS NOT NULL
WINDOW same_use AS (PARTITION BY account_clean, sku_clean, ts_utc_corrected ORDER BY row_order)
QUALIFY row_order > first_row_order
