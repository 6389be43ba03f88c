SELECT region, region_clean, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, region)::INT AS pair_rank
FROM records
WHERE region_clean IS NOT NULL
GROUP BY region, region_clean
QUALIFY pair_rank <= 20
