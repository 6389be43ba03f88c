SELECT row_order, pricing_type_clean
FROM records
