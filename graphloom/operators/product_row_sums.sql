-- Row sums of M x N.
WITH e AS (SELECT * FROM matrix_entries WHERE v IS NOT NULL),
m AS (SELECT * FROM e WHERE matrix = 'M'), n AS (SELECT * FROM e WHERE matrix = 'N')
SELECT m.i, sum(m.v * n.v) AS total FROM m JOIN n ON m.j = n.i GROUP BY m.i
