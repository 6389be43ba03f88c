SELECT
    currency_clean,
    CASE WHEN cost_clean IS NULL THEN 'no_cost'
        WHEN currency_clean = 'INR' THEN 'native'
        WHEN currency_clean NOT IN ('USD', 'EUR', 'GBP') THEN 'unsupported'
        WHEN fx_rate_clean IS NULL THEN 'no_rate'
        WHEN fx_rate_clean = 0 THEN 'zero_rate'
        WHEN fx_rate_clean < 0 THEN 'negative_rate'
        ELSE 'converted' END AS outcome,
    count(*) AS n_rows,
    coalesce(sum(cost_clean), 0)::DECIMAL(28, 2) AS cost_total,
    coalesce(sum(cost_inr), 0)::DECIMAL(28, 2) AS inr_total
FROM clean
GROUP BY ALL
