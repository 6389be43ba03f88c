SELECT * EXCLUDE row_order REPLACE (strftime(ts_utc_corrected, '%Y-%m-%d %H:%M:%S+00:00') AS ts_utc_corrected)
FROM clean
