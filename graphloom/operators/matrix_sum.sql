-- M + N cell by cell.
SELECT i, j, sum(v) AS v FROM matrix_entries WHERE v IS NOT NULL AND matrix IN ('M', 'N') GROUP BY i, j
