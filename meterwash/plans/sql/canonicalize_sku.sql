SELECT row_order, sku_clean, in_catalog
FROM records
