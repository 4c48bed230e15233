-- Gram matrix M^T x M.
WITH m AS (SELECT * FROM matrix_entries WHERE v IS NOT NULL AND matrix = 'M')
SELECT a.j AS j1, b.j AS j2, sum(a.v * b.v) AS v FROM m a JOIN m b ON a.i = b.i GROUP BY a.j, b.j
