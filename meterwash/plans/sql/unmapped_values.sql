SELECT column_name, upper(cell) AS spelling, count(*) AS n_rows, min(row_order) AS first_row_order
FROM (
    SELECT
        row_order,
        CASE WHEN NOT in_catalog THEN t_sku END AS sku,
        CASE WHEN region_clean NOT IN ('ap-south-1', 'us-east-1', 'eu-central-1', 'ca-central-1', 'ap-southeast-1')
            THEN t_region END AS region,
        CASE WHEN NOT regexp_full_match(upper(t_unit), 'S|SEC|SECONDS?|MIN|MINUTES?|HRS?|HOURS?')
            THEN t_unit END AS unit,
        CASE WHEN currency_clean NOT IN ('INR', 'USD', 'EUR', 'GBP') THEN t_currency END AS currency,
        CASE WHEN tag_env_clean = 'UNKNOWN' THEN t_tag_env END AS tag_env,
        CASE WHEN pricing_type_clean = 'UNKNOWN' THEN t_pricing_type END AS pricing_type,
        CASE WHEN department_clean = 'UNALLOCATED' THEN t_department END AS department,
        CASE WHEN project_clean = 'UNALLOCATED' THEN t_project END AS project
    FROM records
) UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE row_order)))
WHERE spelling NOT IN ('N/A', 'NA')
GROUP BY ALL
