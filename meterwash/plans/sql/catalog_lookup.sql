SELECT
    row_order,
    coalesce(r.canonical, region_clean) AS region_clean,
    coalesce(d.canonical, department_clean) AS department_clean,
    coalesce(p.canonical, project_clean) AS project_clean,
    try_cast(trunc(usage_number * coalesce(u.seconds, unit_seconds)::DECIMAL(7, 0)) AS BIGINT) AS usage_seconds,
    list_count([r.alias, d.alias, p.alias, u.unit])::INT AS n_matched
FROM records
LEFT JOIN region_aliases AS r ON r.alias = region_key
LEFT JOIN department_aliases AS d ON d.alias = department_key
LEFT JOIN project_aliases AS p ON p.alias = project_key
LEFT JOIN unit_factors AS u ON u.unit = lower(t_unit)
