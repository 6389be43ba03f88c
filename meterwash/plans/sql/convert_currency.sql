SELECT row_order, cost_clean, currency_clean, fx_rate_clean, cost_inr
FROM records
