SELECT
    account_clean, ts_utc, sku_clean, delivery_no, row_order, usage_seconds, cost_inr,
    row_number() OVER versions AS n_versions,
    (cost_inr::DECIMAL(28, 2) - first(cost_inr) OVER versions)::DECIMAL(28, 2) AS change_inr
FROM (
    SELECT DISTINCT ON (account_clean, ts_utc, sku_clean, delivery_no) *
    FROM received
    WHERE account_clean IS NOT NULL AND ts_utc IS NOT NULL AND sku_clean IS NOT NULL
    ORDER BY row_order
)
WINDOW versions AS (PARTITION BY account_clean, ts_utc, sku_clean ORDER BY delivery_no)
QUALIFY lead(delivery_no) OVER versions IS NULL
