SELECT row_order, cost_clean, currency_clean
FROM records
