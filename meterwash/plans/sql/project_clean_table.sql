SELECT * EXCLUDE row_order
FROM clean
