SELECT row_order, currency, currency_clean
FROM records
