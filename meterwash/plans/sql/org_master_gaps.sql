SELECT
    column_name,
    CASE WHEN raw_key NOT IN ('N/A', 'NA', 'UNKNOWN') THEN raw_key END AS allocation_key,
    CASE WHEN allocation_key IS NULL THEN 'missing' WHEN bool_or(listed) THEN 'valid_unmapped' ELSE 'unlisted' END
        AS status,
    count(*) AS n_rows,
    coalesce(sum(cost_inr), 0)::DECIMAL(28, 2) AS inr_total
FROM (
    SELECT 'department', department_key, department_key IN ('SECURITY', 'ML', 'DEVOPS'), cost_inr
    FROM kept WHERE department_clean = 'UNALLOCATED'
    UNION ALL
    SELECT 'project', project_key, project_key IN ('PROJ-GAMMA', 'PROJ-EPSILON'), cost_inr
    FROM kept WHERE project_clean = 'UNALLOCATED'
) AS gaps (column_name, raw_key, listed, cost_inr)
GROUP BY column_name, allocation_key
