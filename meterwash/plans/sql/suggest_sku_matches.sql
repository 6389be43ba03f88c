SELECT sku_clean, n_rows, min(canonical) AS suggestion, distance, count(DISTINCT canonical)::INT AS n_tied
FROM (SELECT sku_clean, count(*) AS n_rows FROM records WHERE NOT in_catalog AND sku_clean IS NOT NULL GROUP BY ALL)
LEFT JOIN LATERAL (
    SELECT canonical, levenshtein(sku_clean, canonical)::INT AS distance
    FROM sku_catalog
    WHERE distance <= 2
    QUALIFY rank() OVER (ORDER BY distance) = 1
) ON true
GROUP BY ALL
