SELECT *
FROM baseline
