WITH cells AS (
    SELECT row_order, resource_id_clean, column_name, label, label IN ('UNTAGGED', 'UNKNOWN', 'UNALLOCATED') AS is_gap
    FROM clean UNPIVOT (label FOR column_name IN (tag_owner_clean, tag_env_clean, department_clean, project_clean))
    WHERE resource_id_valid
),
usual AS (
    SELECT
        resource_id_clean,
        column_name,
        label AS proposed,
        count(*) AS n_supporting,
        count(*) / sum(count(*)) OVER (PARTITION BY resource_id_clean, column_name) AS support_share
    FROM cells
    WHERE NOT is_gap
    GROUP BY resource_id_clean, column_name, label
    QUALIFY row_number() OVER (PARTITION BY resource_id_clean, column_name ORDER BY count(*) DESC, label) = 1
)
SELECT row_order, resource_id_clean, column_name, proposed, n_supporting, support_share
FROM cells JOIN usual USING (resource_id_clean, column_name)
WHERE is_gap
