WITH ${base} ${launch} ${flags}
x AS (SELECT 1)
SELECT * FROM flags
