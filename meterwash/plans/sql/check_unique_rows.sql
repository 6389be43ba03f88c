WITH copies AS (
    SELECT 'raw_record' AS subject, count(*) AS n FROM (SELECT * EXCLUDE row_order FROM loaded) AS whole GROUP BY whole
    UNION ALL
    SELECT 'clean_record', count(*) FROM (SELECT * EXCLUDE row_order FROM clean) AS whole GROUP BY whole
    UNION ALL
    SELECT 'raw_usage_id', count(*) FROM loaded WHERE usage_id IS NOT NULL GROUP BY usage_id
    UNION ALL
    SELECT 'clean_usage_id', count(*) FROM clean WHERE usage_id IS NOT NULL GROUP BY usage_id
)
SELECT
    subject,
    coalesce(sum(n), 0)::BIGINT AS n_rows,
    count(n) AS n_distinct,
    count(*) FILTER (n > 1) AS n_repeated,
    n_rows = n_distinct AS passed
FROM (VALUES ('raw_record'), ('clean_record'), ('raw_usage_id'), ('clean_usage_id')) AS subjects (subject)
LEFT JOIN copies USING (subject)
GROUP BY subject
