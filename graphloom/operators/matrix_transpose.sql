-- Transpose of canonical M.
SELECT j AS i, i AS j, sum(v) AS v FROM matrix_entries WHERE v IS NOT NULL AND matrix = 'M' GROUP BY i, j
