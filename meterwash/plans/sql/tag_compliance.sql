SELECT
    account_clean,
    count(*) AS n_rows,
    count(*) FILTER (complies) AS n_compliant,
    n_compliant / n_rows AS compliant_share,
    coalesce(sum(cost_inr) FILTER (NOT complies), 0)::DECIMAL(28, 2) AS noncompliant_inr,
    count(DISTINCT resource_id_clean) FILTER (resource_id_valid) AS n_resources,
    count(DISTINCT resource_id_clean) FILTER (resource_id_valid AND n_owners > 1) AS n_disputed
FROM (
    SELECT
        *,
        tag_owner_clean <> 'UNTAGGED' AND tag_env_clean NOT IN ('UNTAGGED', 'UNKNOWN') AS complies,
        count(DISTINCT nullif(tag_owner_clean, 'UNTAGGED')) OVER (PARTITION BY account_clean, resource_id_clean)
            AS n_owners
    FROM clean
)
GROUP BY account_clean
