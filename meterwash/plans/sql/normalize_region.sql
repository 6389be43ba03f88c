SELECT row_order, region_clean
FROM records
