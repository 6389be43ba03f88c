SELECT
    column_name,
    regexp_replace(regexp_replace(coalesce(trimmed_cell, ''), '\d+', '9', 'g'), '\pL+', 'a', 'g') AS shape,
    count(*) AS n_rows,
    count(*) FILTER (unreadable) AS n_unreadable,
    min(row_order) AS first_row_order
FROM (
    SELECT row_order, 'ts', ts, t_ts, ts_utc IS NULL FROM records
    UNION ALL
    SELECT row_order, 'usage', usage, t_usage, usage_seconds IS NULL FROM records
    UNION ALL
    SELECT row_order, 'cost', cost, t_cost, cost_clean IS NULL FROM records
    UNION ALL
    SELECT row_order, 'fx_rate', fx_rate, t_fx_rate, fx_rate_clean IS NULL FROM records
    UNION ALL
    SELECT row_order, 'log_skew_seconds', log_skew_seconds, t_log_skew_seconds, log_skew_seconds_clean IS NULL
    FROM records
) AS cells (row_order, column_name, cell, trimmed_cell, unreadable)
WHERE cell IS NOT NULL
GROUP BY ALL
