SELECT
    region_clean,
    count(*) AS n_rows,
    count(log_skew_seconds_clean) AS n_measured,
    count(*) FILTER (large_skew) AS n_large,
    median(log_skew_seconds_clean) AS median_skew,
    count(*) FILTER (ts_utc::DATE <> ts_utc_corrected::DATE) AS n_day_moved,
    count(*) FILTER (date_trunc('month', ts_utc) <> date_trunc('month', ts_utc_corrected)) AS n_month_moved
FROM records
GROUP BY region_clean
