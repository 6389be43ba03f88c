SELECT
    coalesce(strftime(ts_utc_corrected, '%Y-%m'), 'unknown') AS billing_month,
    count(*) AS n_rows,
    count(DISTINCT account_clean) AS n_accounts,
    coalesce(sum(cost_inr), 0)::DECIMAL(28, 2) AS inr_total
FROM clean
GROUP BY billing_month
