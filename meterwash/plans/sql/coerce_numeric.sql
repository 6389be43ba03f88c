SELECT
    row_order,
    CASE WHEN regexp_full_match(COLUMNS(* EXCLUDE row_order), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(try_cast(COLUMNS(* EXCLUDE row_order) AS DOUBLE))
        THEN try_cast(COLUMNS(* EXCLUDE row_order) AS DOUBLE) END
FROM (
    SELECT row_order, t_usage, t_fx_rate, t_log_skew_seconds, t_meter_count FROM records
) AS cells (row_order, usage, fx_rate, log_skew_seconds, meter_count)
