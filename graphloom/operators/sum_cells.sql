-- Canonical form of each stored matrix.
SELECT matrix, i, j, sum(v) AS v, count(*) AS n_entries
FROM matrix_entries WHERE v IS NOT NULL AND matrix IN ('M', 'N') GROUP BY matrix, i, j
