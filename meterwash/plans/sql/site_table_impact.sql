SELECT
    column_name,
    value_before,
    value_after,
    count(*) AS n_rows,
    coalesce(sum(cost_inr), 0)::DECIMAL(28, 2) AS inr_total
FROM (
    SELECT 'region_clean', region_clean, canonical, cost_inr FROM kept JOIN region_aliases ON alias = region_key
    UNION ALL
    SELECT 'department_clean', department_clean, canonical, cost_inr
    FROM kept JOIN department_aliases ON alias = department_key
    UNION ALL
    SELECT 'project_clean', project_clean, canonical, cost_inr FROM kept JOIN project_aliases ON alias = project_key
    UNION ALL
    SELECT 'unit_seconds', unit_seconds::VARCHAR, site.seconds::VARCHAR, cost_inr
    FROM kept JOIN unit_factors AS site ON site.unit = lower(t_unit)
) AS changes (column_name, value_before, value_after, cost_inr)
WHERE value_before <> value_after
GROUP BY ALL
