SELECT
    column_name,
    label,
    count(*) AS n,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, label)::INT AS label_rank
FROM (SELECT free_tier_clean, tag_owner_clean, tag_env_clean, price_version_clean, pricing_type_clean FROM records)
UNPIVOT (label FOR column_name IN (COLUMNS(*)))
GROUP BY column_name, label
QUALIFY column_name <> 'tag_owner_clean' OR label_rank <= 10
