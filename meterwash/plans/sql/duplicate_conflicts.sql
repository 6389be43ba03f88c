SELECT
    first_row_order,
    account_clean,
    ts_utc,
    sku_clean,
    count(*) AS n_rows,
    CASE WHEN account_clean IS NULL OR ts_utc IS NULL OR sku_clean IS NULL THEN 'missing_key'
        WHEN count(DISTINCT cells) = 1 THEN 'identical'
        WHEN count(DISTINCT (usage_seconds, cost_clean, currency_clean)) = 1 THEN 'respelled'
        ELSE 'conflict' END AS kind,
    coalesce(sum(cost_inr) FILTER (duplicate_flag), 0)::DECIMAL(28, 2) AS dropped_inr
FROM records JOIN (SELECT row_order, [*COLUMNS(* EXCLUDE row_order)] AS cells FROM loaded) USING (row_order)
GROUP BY first_row_order, account_clean, ts_utc, sku_clean
HAVING count(*) > 1
