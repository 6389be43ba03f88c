WITH cells AS (
    SELECT * FROM loaded UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE row_order)))
)
SELECT *, row_number() OVER (PARTITION BY section ORDER BY n DESC, item)::INT AS item_rank
FROM (
    SELECT 'shape' AS section, 'rows' AS item, count(*) AS n FROM loaded
    UNION ALL
    SELECT 'shape', 'columns', 28
    UNION ALL
    SELECT 'nulls', name, count(*) - count(cell) FROM cells GROUP BY name
    UNION ALL
    SELECT name, cell, count(*)
    FROM cells
    WHERE name IN ('account', 'unit', 'region', 'pricing_type') AND cell IS NOT NULL
    GROUP BY ALL
)
QUALIFY section <> 'account' OR item_rank <= 20
