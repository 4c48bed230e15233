-- The 100 cells of M x N with largest absolute value.
WITH e AS (SELECT * FROM matrix_entries WHERE v IS NOT NULL),
m AS (SELECT * FROM e WHERE matrix = 'M'), n AS (SELECT * FROM e WHERE matrix = 'N'),
c AS (SELECT m.i, n.j, sum(m.v * n.v) AS v FROM m JOIN n ON m.j = n.i GROUP BY m.i, n.j)
SELECT CAST(row_number() OVER (ORDER BY abs(v) DESC, i, j) AS INTEGER) AS rank, i, j, v FROM c
ORDER BY abs(v) DESC, i, j LIMIT 100
