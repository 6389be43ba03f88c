SELECT row_order, free_tier_clean
FROM records
