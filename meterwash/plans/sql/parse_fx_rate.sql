SELECT row_order, fx_rate, fx_rate_clean
FROM records
