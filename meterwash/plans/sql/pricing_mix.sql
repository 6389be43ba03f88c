SELECT
    sku_clean,
    price_version_clean,
    pricing_type_clean,
    count(*) AS n_rows,
    try_cast(sum(usage_seconds) AS BIGINT) AS seconds_total,
    sum(cost_inr)::DECIMAL(28, 2) AS inr_total,
    3600 * sum(cost_inr)::DOUBLE / sum(usage_seconds) AS inr_per_hour,
    sum(usage_seconds) / sum(sum(usage_seconds)) OVER (PARTITION BY sku_clean, price_version_clean) AS usage_share
FROM clean
WHERE sku_clean IS NOT NULL AND cost_inr IS NOT NULL AND usage_seconds > 0 AND free_tier_clean = 'NONE'
GROUP BY sku_clean, price_version_clean, pricing_type_clean
