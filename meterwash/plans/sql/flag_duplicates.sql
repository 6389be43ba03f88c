SELECT row_order, account_clean, ts_utc, sku_clean, first_row_order, duplicate_flag
FROM records
