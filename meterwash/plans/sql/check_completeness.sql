SELECT
    region_clean,
    column_name,
    n_rows,
    n_present,
    n_present / n_rows AS present_share,
    if(column_name IN ('account_clean', 'sku_clean'), n_present = n_rows, 20 * n_present > 19 * n_rows) AS passed
FROM (
    SELECT
        region_clean,
        count(*) AS n_rows,
        count(COLUMNS(['account_clean', 'sku_clean', 'ts_utc_corrected', 'usage_seconds', 'cost_clean']))
    FROM clean
    GROUP BY region_clean
) UNPIVOT (n_present FOR column_name IN (COLUMNS(* EXCLUDE (region_clean, n_rows))))
