SELECT
    account_clean,
    sku_clean,
    count(*) AS n_rows,
    count(usage_seconds) AS n_measured,
    try_cast(coalesce(sum(usage_seconds), 0) AS BIGINT) AS seconds_total,
    coalesce(sum(cost_inr), 0)::DECIMAL(28, 2) AS inr_total
FROM clean
GROUP BY ALL
