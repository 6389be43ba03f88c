SELECT row_order, ts_utc, log_skew_seconds_clean, ts_utc_corrected
FROM records
