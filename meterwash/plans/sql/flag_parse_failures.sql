SELECT row_order, ts, ts_parse_failed
FROM records
