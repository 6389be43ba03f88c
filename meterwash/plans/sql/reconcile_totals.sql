SELECT
    currency_clean,
    count(*) AS n_read,
    count(*) FILTER (duplicate_flag) AS n_dropped,
    count(*) FILTER (NOT duplicate_flag) AS n_kept,
    count(cost) FILTER (NOT duplicate_flag AND cost_clean IS NULL) AS n_unreadable,
    coalesce(sum(cost_clean), 0)::DECIMAL(28, 2) AS cost_read,
    coalesce(sum(cost_clean) FILTER (duplicate_flag), 0)::DECIMAL(28, 2) AS cost_dropped,
    coalesce(sum(cost_clean) FILTER (NOT duplicate_flag), 0)::DECIMAL(28, 2) AS cost_kept
FROM records
GROUP BY currency_clean
