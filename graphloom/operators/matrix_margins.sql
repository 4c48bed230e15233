-- Row and column sums of each stored matrix.
WITH e AS (SELECT * FROM matrix_entries WHERE v IS NOT NULL AND matrix IN ('M', 'N'))
SELECT matrix, 'row' AS axis, i AS "index", sum(v) AS total, count(*) AS n_entries FROM e GROUP BY matrix, i
UNION ALL
SELECT matrix, 'col' AS axis, j AS "index", sum(v) AS total, count(*) AS n_entries FROM e GROUP BY matrix, j
