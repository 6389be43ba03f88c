SELECT
    (SELECT count(*) FROM loaded) AS n_rows,
    count(*)::INT AS n_columns,
    string_agg(column_name, ',') AS column_names
FROM (DESCRIBE SELECT * EXCLUDE (row_order, received_at) FROM raw_billing)
