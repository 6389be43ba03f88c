SELECT row_order, account_clean
FROM records
