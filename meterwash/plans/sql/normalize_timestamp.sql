SELECT row_order, ts_utc, ts_parse_failed
FROM records
