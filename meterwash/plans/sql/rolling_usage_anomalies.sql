SELECT
    row_order,
    account_clean,
    sku_clean,
    usage_seconds,
    n_history,
    CASE WHEN n_history >= 10 THEN (usage_seconds - mean) / if(spread = 0, 1, spread) END AS rolling_zscore,
    coalesce(abs(rolling_zscore) > 3, false) AS rolling_flag
FROM (
    SELECT
        *,
        count(*) OVER history AS n_history,
        avg(usage_seconds) OVER history AS mean,
        stddev_samp(usage_seconds) OVER history AS spread
    FROM clean
    WHERE account_clean IS NOT NULL AND sku_clean IS NOT NULL
        AND ts_utc_corrected IS NOT NULL AND usage_seconds IS NOT NULL
    WINDOW history AS (
        PARTITION BY account_clean, sku_clean
        ORDER BY ts_utc_corrected RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 SECOND PRECEDING
    )
)
