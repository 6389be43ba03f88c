SELECT
    column_name,
    n_rows - n_filled AS n_null,
    n_rows,
    row_number() OVER (ORDER BY n_filled, column_name)::INT AS null_rank
FROM (SELECT count(*) AS n_rows, count(COLUMNS(* EXCLUDE row_order)) FROM clean)
UNPIVOT (n_filled FOR column_name IN (COLUMNS(* EXCLUDE n_rows)))
QUALIFY null_rank <= 10
