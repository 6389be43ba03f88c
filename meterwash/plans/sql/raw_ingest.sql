SELECT *
FROM loaded
