SELECT row_order, price_version_clean
FROM records
