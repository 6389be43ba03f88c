SELECT row_order, usage, unit, usage_seconds, cost, currency, cost_clean, currency_clean
FROM records
ORDER BY row_order
LIMIT 15
