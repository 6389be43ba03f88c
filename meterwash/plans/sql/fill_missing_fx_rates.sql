SELECT
    taker.row_order,
    taker.currency_clean,
    taker.ts_utc_corrected,
    taker.cost_clean,
    donor.row_order AS donor_row_order,
    donor.fx_rate_clean AS fx_rate_filled,
    try_cast(round(taker.cost_clean::DECIMAL(20, 2) * donor.fx_rate_clean, 2) AS DECIMAL(18, 2)) AS cost_inr_filled
FROM clean AS taker
ASOF LEFT JOIN (
    SELECT DISTINCT ON (currency_clean, ts_utc_corrected) * FROM clean WHERE fx_rate_clean > 0 ORDER BY row_order DESC
) AS donor ON donor.currency_clean = taker.currency_clean AND donor.ts_utc_corrected <= taker.ts_utc_corrected
WHERE taker.currency_clean IN ('USD', 'EUR', 'GBP') AND coalesce(taker.fx_rate_clean, 0) <= 0
