SELECT *
FROM clean
